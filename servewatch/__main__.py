"""Command-line entry point."""

from servewatch.cli import main

if __name__ == "__main__":
    main()

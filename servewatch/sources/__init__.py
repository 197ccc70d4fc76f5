"""Readers and writers for input tables, wire messages, profile documents and the monitor's own tables."""

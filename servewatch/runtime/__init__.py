"""What every job needs from its surroundings: a session, the file system and shared working space."""

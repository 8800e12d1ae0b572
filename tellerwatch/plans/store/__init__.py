"""Writing, reading and maintaining the keyed alert store."""

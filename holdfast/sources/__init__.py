"""Readers, parsers and sinks for table I/O."""

"""Jobs that read a growing table as a stream and resume from saved progress."""

"""Jobs that read, audit and repair dimension history."""

"""DataFrame -> DataFrame operators: repeats, parsing, sessions, movement, patterns, views."""

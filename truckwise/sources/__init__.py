"""Table readers and writers: the declared snapshot schema, CSV input, file-system helpers."""

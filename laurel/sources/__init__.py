"""Table schemas, readers and the versioned catalogue store."""

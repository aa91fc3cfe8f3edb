"""Log schemas, readers, sinks and versioned tables."""

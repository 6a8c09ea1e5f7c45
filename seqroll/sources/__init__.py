"""Tables: declared schemas, readers, range scans, appends and the run store."""

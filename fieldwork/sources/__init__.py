"""Storage I/O: readers and restart-safe writers."""

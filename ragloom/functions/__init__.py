"""Column expressions, and the few per-document helpers that have no built-in equivalent."""

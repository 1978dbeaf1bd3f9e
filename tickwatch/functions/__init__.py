"""Column expressions: strict tick decoding, request parsing, display text."""

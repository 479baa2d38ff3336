"""Column expressions: JSON document access, coercions and text scrubbing."""

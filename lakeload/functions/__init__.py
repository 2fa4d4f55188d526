"""Column expressions: the landed text format and text comparison keys."""

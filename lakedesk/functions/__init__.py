"""Column expressions shared by the operators (paths, text, formats)."""

"""Column expressions shared by batch and streaming code, so each business rule is defined once."""

"""Column expressions: path parsing and label/number text handling."""

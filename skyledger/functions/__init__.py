"""Column expressions: dates, condition labels, cells, documents, arrays."""

"""Column expressions: epoch-millisecond times, documents, search responses."""

"""Column-level building blocks: strict text parsers and business rules."""

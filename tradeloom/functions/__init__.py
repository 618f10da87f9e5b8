"""Column expressions: keyed random draws, dates, identifiers, strict parsing and name normalization."""

"""Column expressions for bibliographic text, identifiers, names, MARC fields and file names."""

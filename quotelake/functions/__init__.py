"""Column expressions: parsing, calendar arithmetic, message codecs, JSON."""

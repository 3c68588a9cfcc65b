"""Column expressions: time zones and parsing, curves, statistics, document text."""

"""Writers: ordered exports, evolving appends and repair publishing."""

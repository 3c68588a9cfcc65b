"""Table loading and extraction of readings from landed documents and files."""

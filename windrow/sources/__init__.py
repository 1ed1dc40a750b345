"""Input tables, raw file parsers, and job output tables and files."""

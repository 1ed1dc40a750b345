"""Column expressions: coordinates, times, text parsing, physical quantities and scores."""

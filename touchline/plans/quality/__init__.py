"""Data quality checks for the raw inputs and the warehouse."""

"""Data quality checks for raw quotes and stored price histories."""

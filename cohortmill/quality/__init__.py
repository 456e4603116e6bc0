"""Data quality checks to run on the results export before relying on a refresh."""

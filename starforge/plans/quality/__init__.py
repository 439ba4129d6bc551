"""Data quality checks that gate writes, and monitoring of their results over time."""

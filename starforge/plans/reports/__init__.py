"""Report datasets and their CSV exports."""

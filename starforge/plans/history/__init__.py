"""Bronze-layer listing history: merges, maintenance and historical queries."""

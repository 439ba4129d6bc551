"""Analytical queries on films, genres and casts."""

"""The silver star schema (films, actors, genres and dates) and the gold views built on it."""

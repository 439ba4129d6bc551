"""Domain-agnostic DataFrame operators. Column names and dates are passed as arguments."""

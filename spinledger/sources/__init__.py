"""Read the store's tables, and write results and intermediate tables."""

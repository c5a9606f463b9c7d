"""Generic DataFrame transformations that are independent of the store's schema."""

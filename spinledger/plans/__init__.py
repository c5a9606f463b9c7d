"""Lazy views of the store shared by several reports: sales, buyers, baskets and events."""

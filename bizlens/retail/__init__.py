"""Retail baskets: product revenue, discounts, basket size and membership."""

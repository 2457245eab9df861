"""Weekly sales: cleaning, shares of totals and before/after comparisons."""

"""Column-expression helpers: exact half-up rounding, month labels, risk tiers and enum order."""

"""Column expressions: UTC calendar fields, exact sums and means, distributed exact medians."""

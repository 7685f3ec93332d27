"""Column expressions shared by the operators: metrics, grains, filters, parsing."""

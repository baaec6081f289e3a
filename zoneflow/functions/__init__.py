"""Column functions: time conversions and display values, all built-in expressions."""

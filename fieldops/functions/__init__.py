"""Column expressions for string, numeric and timestamp fields in work orders."""

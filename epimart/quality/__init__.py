"""Data quality checks for landed responses, raw rows, typed reports and the warehouse."""

"""Statistical models fitted on sales data."""

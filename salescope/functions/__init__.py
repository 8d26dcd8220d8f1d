"""Column expressions shared by all plans: status keys, exact ratios, dates, display formats."""

"""Column expressions for exact monetary arithmetic, timezone-naive dates and business rules."""

"""Column expressions shared by every layer: typing, business rules, dates."""

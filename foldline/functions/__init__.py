"""Column expressions shared by the operators (dates, value checks, argmax)."""

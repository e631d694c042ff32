"""Column expressions shared by the operators: time, calendar, geometry, hashing, text."""

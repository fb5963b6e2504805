"""Column expressions shared by the operators: numbers, times, text and JSON."""

"""Column expressions used by the operators: geometry, time and JSON helpers."""

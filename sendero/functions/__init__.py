"""Column-level functions shared by the operators: geometry, numbers, text and JSON."""

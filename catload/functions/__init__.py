"""Column expressions shared by the operators: JSON kinds and field rules."""

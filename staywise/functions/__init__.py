"""Column expressions shared by the retention operators."""

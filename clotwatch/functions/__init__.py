"""Column expressions shared by the operators and the screening stages."""

"""Column expressions shared by the operators, plans and streaming jobs."""

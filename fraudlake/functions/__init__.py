"""Column expressions shared by the operators: payload parsing, checks, scoring, ids."""

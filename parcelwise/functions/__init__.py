"""Column expressions shared by the extracts, cost calculations and reports."""

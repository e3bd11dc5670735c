"""Column expressions shared by the operators.

Each function takes and returns ``Column`` objects built from Spark's own
expressions, so they run inside whole-stage code generation.
"""

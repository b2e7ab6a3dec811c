"""Column expressions: date and time parsing, numeric casts, text cleaning, keys.

Each function maps Columns to a Column built from Spark built-ins, so the
work stays in whole-stage code generation with no Python in the hot path.
"""

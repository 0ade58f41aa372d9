"""Column functions for strings, numbers, timestamps, JSON and landing paths.

Like Spark's own functions, each takes a column or column name and returns a column. They use only
built-in expressions, return null for invalid input instead of raising, and are independent of the
session time zone and ANSI mode.
"""

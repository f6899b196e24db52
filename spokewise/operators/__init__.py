"""Reusable, table-agnostic ``DataFrame -> DataFrame`` operators.

Column names that start with an underscore are reserved for internal use by the operators.
"""

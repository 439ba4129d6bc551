"""The film release warehouse, composed from the generic operators.

Each package implements the jobs for one subject area as functions over DataFrames and warehouses.
Its ``queries`` module runs them on a directory of input tables, and its ``.sql`` files provide
reference implementations for the tests.
"""

"""Generic DataFrame transformations.

Operators take column names as arguments and are independent of the source extracts. Each is
designed for skewed inputs, where a single key may account for a large share of the rows.
"""

"""Generic DataFrame operators, parameterized by column name and not tied to any table.

All are designed for skewed data, where one key, group or duplicate set may be a third of the rows.
"""

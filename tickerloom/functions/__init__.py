"""Column expressions for cleaning and parsing raw text: whitespace, dates, numbers and JSON.

Complex expressions are built as SQL strings, so they accept a column name or any SQL expression. This takes
one JVM call, whereas building the same expression from ``Column`` objects would take hundreds.
"""

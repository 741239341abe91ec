"""Operators that turn a corpus into training data: labelling, filtering, deduplication, mixing and tokenising.

Nothing else in the library depends on this subpackage. Unless documented otherwise, operators preserve all input rows
and columns, and an output column overwrites any input column of the same name. No other column names can collide,
texts are never truncated, and empty input produces empty output.
"""

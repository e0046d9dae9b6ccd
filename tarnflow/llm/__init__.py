"""Operators that turn a text corpus into training data for language models.

Nothing else in the library imports this package. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- duplicate rows are processed independently, and empty input produces empty output;
- an output column replaces any input column with the same name.
"""

"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a string ``text``. Unless an operator documents otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Each input row produces one output row, so duplicates are preserved and empty input produces empty output.
- A null ``doc_id`` is passed through like any other value.
- Reports contain ``doc_id`` and the operator's output columns. Other input columns are ignored, regardless of name.
- Filters return the retained rows with exactly their input columns.

Nothing else in the library imports this package.
"""

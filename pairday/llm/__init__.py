"""Operators that prepare a text corpus for training language models.

The input is a table of documents with a numeric ``doc_id`` and a ``text`` column. Unless
documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Every input row produces a result, even if its id is null or duplicated.
- Empty input produces an empty result with the usual schema.
- Extra columns are ignored, regardless of their names. Functions that return documents pass
  these columns through unchanged.
"""

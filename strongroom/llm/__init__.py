"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. All operators handle edge cases the same way:

* Null text is treated as empty. Texts are never truncated, regardless of length.
* Extra columns are never read, so their names can't collide. Functions that return documents pass them through.
* Empty input produces empty output.
* Per-document operators return one row per input row, regardless of its ``doc_id``.
* Cross-document operators identify documents by ``doc_id``. Rows with the same id count as one document, represented
  by the row whose text sorts last. Rows with a null ``doc_id`` are excluded from comparisons and reports, and
  functions that return documents pass them through unchanged.

Nothing else in the library imports this package.
"""

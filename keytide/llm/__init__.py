"""Operators that prepare a text corpus for training language models.

Each operator takes DataFrames and returns a DataFrame; ``jobs`` applies them to the tables in a
data directory. A document is a row with an integer ``doc_id`` and a ``text``. Unless documented
otherwise:

- null text is treated as an empty string;
- rows with a null ``doc_id`` are dropped, since results cannot reference them;
- other columns are never read, regardless of name, and filters pass them through unchanged;
- empty input produces an empty result with the same output schema.

Operators that need intermediate tables take a ``ScratchSpace``, which must outlive their result.
"""

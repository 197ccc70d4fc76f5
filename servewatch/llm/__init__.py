"""Operators that prepare text corpora for training language models.

Unless documented otherwise, an operator takes a DataFrame with ``doc_id`` and ``text`` columns and returns it with
result columns added. All operators follow these rules:

- Each input row yields one output row, including duplicate rows and rows with a null or non-unique ``doc_id``.
  Empty input yields empty output.
- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Other columns pass through unchanged, unless a result column of the same name overwrites them.
"""

"""Operators that turn web pages and raw documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Every input row gets a result, including duplicate rows and rows with a null id.
- An empty input produces an empty result with the usual schema.
- Extra columns never affect an operator, regardless of their names. Operators that return
  documents pass them through unchanged, and operators that return analysis results drop them. The
  one exception is an int or bigint ``n_chars``, which is treated as the text length and updated
  when the text changes.
"""

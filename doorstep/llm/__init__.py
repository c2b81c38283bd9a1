"""Text corpus preprocessing for language model training.

Documents are rows with a ``doc_id`` of type long and a ``text``. Operators handle edge cases in one of two ways:

* Row-level operators preserve all rows and columns, regardless of ID. An input column with the same name
  as an output column is overwritten.
* Cross-document operators key documents by ID (see ``corpus.deduplicate_by_id``) and ignore other columns.

Null text is treated as an empty string, input text is never truncated, and empty input produces an empty result.
Invalid UTF-8 bytes are decoded as the Unicode replacement character.
"""

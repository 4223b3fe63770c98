"""Text corpus preprocessing for language model training: filtering, deduplication, scoring and tokenization.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column, and follow these rules:

- Rows with a null id are dropped.
- Rows are deduplicated by id, keeping the row with the lexicographically greatest text.
- Null text is treated as an empty string. Text is never truncated.
- Columns that an operator does not use are ignored regardless of their names; filters pass them through.
- Empty input produces an empty DataFrame with the usual output schema.
"""

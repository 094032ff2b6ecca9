"""Corpus preparation for LLM training: filtering, deduplication, scanning, archives, tokenization and packing.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator documents otherwise:

- null text is treated as empty, and text is never truncated;
- rows are deduplicated by id, keeping the text that sorts last; rows with a null id are dropped;
- other columns are never read, regardless of name, and pass through operators that return documents;
- empty input produces an empty result with the usual schema.
"""

"""Text corpus preparation for LLM training: labeling, filtering, deduplication and mixing.

Operators take a DataFrame with ``doc_id`` and ``text``. They read only the columns they specify, so
extra columns can have any name. Empty input gives empty output.
"""

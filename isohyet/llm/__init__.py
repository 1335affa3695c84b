"""Operators that prepare a text corpus for training language models.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless noted otherwise:

- null text is treated as empty, and text is never truncated;
- ``doc_id`` may be null or duplicated, and every input row gets its own result;
- extra columns are ignored regardless of name, and filters pass them through unchanged;
- empty input produces an empty result with the usual schema.

Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""

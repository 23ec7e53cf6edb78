"""Operators that turn a raw text corpus into language-model training data.

All operators follow these conventions, and each documents its own additional edge cases:

- Null text is treated as an empty string, and text is processed in full regardless of length.
- An operator that adds columns preserves every input row and column. An input column with the same name as
  an added column is overwritten; no other name collisions can occur.
- Empty input produces an empty result with the usual schema.
- Intermediate results are checkpointed to ``spark.checkpoint.dir``, so losing an executor only reruns its active tasks.

Nothing else in the library imports this package. See ``README.md`` in this directory for an overview.
"""

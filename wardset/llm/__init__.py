"""Text corpus preparation for language-model training: scoring, deduplication, mixing, sharding.

The operators take a DataFrame of documents and the names of its ID and text columns. Unless
documented otherwise, they follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Other columns are ignored or passed through, regardless of name. An output column replaces any
  existing column with the same name.

Operators that run Python lower the session's Arrow batch size to 8 MB unless it is already set.
Nothing else in the library depends on this package.
"""

"""Operators that prepare a text corpus for training a language model.

They operate on whole documents. Data mixing, the filter audit and the prefix trie document their own outputs; all other
operators take a DataFrame of documents with a ``text`` column and follow this contract:

- There is one output row per input row, including duplicates, so an empty input produces an empty output.
- Null text is treated as an empty string.
- ``doc_id`` is an integer. It may be null or duplicated; such rows are still evaluated on their own text.
- Input columns listed in ``keep`` are passed through, before the output columns. Other columns are ignored regardless
  of name. On a name collision, the output column replaces the passthrough column.

Each task holds a few megabytes of text in memory at a time, or a single document if that is larger. Nothing else in the
library imports this package.
"""

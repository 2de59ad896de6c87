"""Text corpus preprocessing for language model training.

The operators take documents with the columns ``doc_id`` and ``text``. Unless documented otherwise,
null text is treated as empty, texts are never truncated, empty input produces empty output, and
every input row produces an output row, including duplicates and rows with a null id. Extra columns
are passed through; any that share a name with an output column are overwritten.

Nothing else in Shelfwright depends on this package.
"""

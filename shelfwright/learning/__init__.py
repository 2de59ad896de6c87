"""Models that impute values missing from crawled data: prices, makers, JANs and sale status.

Each model is trained with an aggregation and applied with a join. Models are kept as tables, so
they scale with the number of makers, and results are independent of row order and partitioning.
"""

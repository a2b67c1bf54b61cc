"""Statistical models trained on the feed, the catalogue and posted invoices.

Every model is a table of counts or exact sums, so it trains in a few aggregations, has no limit on
vocabulary size, and is deterministic regardless of input partitioning.
"""

"""End-to-end batch jobs that update the ledger: posting, its variants, and maintenance of posted data."""

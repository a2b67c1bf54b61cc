"""Ledgerflow turns a staged sales feed into receivables records with Spark, and audits the result."""

from ledgerflow.config import Settings, load_settings
from ledgerflow.plans.intake import merge_delivery
from ledgerflow.plans.posting import PostingJob
from ledgerflow.session import build_session
from ledgerflow.sources.books import Books, open_books, read_books

__all__ = [
    "Books",
    "PostingJob",
    "Settings",
    "build_session",
    "load_settings",
    "merge_delivery",
    "open_books",
    "read_books",
]

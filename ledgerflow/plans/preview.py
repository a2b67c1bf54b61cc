"""Dry run that exposes the pending feed at each posting stage without publishing anything."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from ledgerflow.config import Settings
from ledgerflow.operators import accounting, feed, headers, numbering
from ledgerflow.plans.posting import next_number
from ledgerflow.plans.rules import DocumentRules, LineRules
from ledgerflow.session import run_concurrently
from ledgerflow.sources.books import Books
from ledgerflow.sources.scans import scan_pending


class PostingPreview:
    """Lazily evaluated posting stages. Each stage loads only the master data it needs."""

    def __init__(self, books: Books, settings: Settings):
        self.books = books
        self.settings = settings

    @cached_property
    def open_rows(self) -> DataFrame:
        return feed.open_rows(scan_pending(self.books, self.settings))

    @cached_property
    def checked(self) -> DataFrame:
        """Open rows with their document's details and ``header_error``."""
        return DocumentRules.load(self.books, self.settings).check(self.open_rows)

    @cached_property
    def lines(self) -> DataFrame:
        """Rows of documents that passed header validation."""
        return headers.get_valid_document_lines(self.checked)

    @cached_property
    def numbered(self) -> DataFrame:
        lines, line_ranges, start_number = run_concurrently(
            self.books.spark,
            lambda: self.lines,
            lambda: numbering.compute_line_ranges(self.open_rows, feed.DOCUMENT_KEY),
            lambda: next_number(self.books),
        )
        return numbering.number_documents(
            lines, feed.DOCUMENT_KEY, start_number, line_ranges
        ).rows

    @cached_property
    def routed(self) -> DataFrame:
        rules, lines = run_concurrently(
            self.books.spark, self._line_rules, lambda: self.lines
        )
        return accounting.compose_revenue_account(rules.route(lines))

    @cached_property
    def judged(self) -> DataFrame:
        rules, lines = run_concurrently(
            self.books.spark, self._line_rules, lambda: self.lines
        )
        return rules.judge(lines)

    @cached_property
    def judged_and_numbered(self) -> DataFrame:
        rules, lines = run_concurrently(
            self.books.spark, self._line_rules, lambda: self.numbered
        )
        return rules.judge(lines)

    def _line_rules(self) -> LineRules:
        return LineRules.load(self.books, self.settings).for_rows(self.open_rows)

"""Orchestrate the jobs for one billing period."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from ledgerflow.plans import maintenance
from ledgerflow.plans.posting import PostingJob
from ledgerflow.sources.books import Books


def run_cycle(
    books: Books,
    job: PostingJob,
    archive_before: datetime,
    delivery: DataFrame | None = None,
) -> Books:
    """Post, retry, reprice and archive, then post the next ``delivery`` if there is one.

    Each job publishes a version that the next job reads back from storage, so an interrupted cycle
    can be rerun from the start without double billing.
    """
    maintenance.require_list_pricing(job.settings)
    steps = [
        job.post,
        job.retry,
        lambda current: maintenance.reprice_lines(current, job.settings),
        lambda current: maintenance.archive_documents(current, archive_before),
    ]
    if delivery is not None:
        steps.append(lambda current: job.post(current, delivery))
    for step in steps:
        step(books.latest())
    return books.latest()

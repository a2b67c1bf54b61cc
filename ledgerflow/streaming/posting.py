"""Streaming job that posts feed rows incrementally."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.plans.intake import ingest_records
from ledgerflow.plans.posting import PostingJob, PostingInput
from ledgerflow.sources.books import Books
from ledgerflow.sources.schemas import ARCHIVE, FEED
from ledgerflow.streaming.batches import start_foreach_batch


def post_incrementally(
    arrivals: DataFrame,
    books: Books,
    job: PostingJob,
    interval: str | None = None,
    clock: Callable[[], datetime] | None = None,
) -> StreamingQuery:
    """Run the posting job on each micro-batch and append the rows, with their statuses, to the feed.

    Rows already published or archived are skipped, so replayed batches and redelivered files are never
    posted twice. A different sale that reuses an existing ``sequence_no`` goes to the feed's quarantine.
    The stream replaces any feed in the static input tables. Master data is prepared once, so changes to it
    take effect on restart. If given, ``clock`` overrides the job's run time for each batch.
    """
    job = job.prepared(books)

    def post_batch(batch_df: DataFrame, batch_id: int, snapshot: Books) -> None:
        draft = snapshot.draft()
        existing_dfs = [
            snapshot.read(name) for name in (FEED, ARCHIVE) if snapshot.published(name)
        ]
        new_records = ingest_records(draft, batch_df, existing_dfs)
        if FEED in snapshot.tables and new_records.isEmpty():
            draft.publish()
        else:
            batch_job = replace(job, run_time=clock()) if clock else job
            batch_job.stage(
                draft, PostingInput.of_arrivals(new_records, job.settings)
            ).publish()

    return start_foreach_batch(arrivals, books, "posting", post_batch, interval)

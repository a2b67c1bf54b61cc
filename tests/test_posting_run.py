"""End-to-end posting tests: published output, failure recovery and idempotency."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULTS
from ledgerflow.functions.accounts import SEGMENTS
from ledgerflow.operators.feed import FeedIdentityError, check_sequence_numbers
from ledgerflow.plans.backfill import BACKFILLED_THROUGH, backfill
from ledgerflow.plans.intake import merge_delivery
from ledgerflow.plans.posting import (
    NEXT_NUMBER,
    REPORT,
    PostingJob,
    next_number,
    get_posted_lines,
)
from ledgerflow.plans.posting_queries import post_custom_pricing
from ledgerflow.plans.step_queries import item_audit_report
from ledgerflow.reports.queries import ledger_journal
from ledgerflow.sources.books import Draft, open_books, read_books
from ledgerflow.sources.schemas import (
    ATTRIBUTES,
    CONTEXT,
    DISTRIBUTIONS,
    FEED,
    GROUP_KEY,
    LINES,
    SCHEMAS,
)
from tests import shop
from tests.shop import distribution, feed_row, line
from tests.support import create_dataframe, collect_sorted_tuples, write_tables

WORKED_EXAMPLE = {
    "sales_feed": [
        feed_row(1, "A1", "CD1LIT", 2, error_msg="old fault"),
        feed_row(2, "A1", "NOPE"),
        feed_row(3, "A1", "MDV2", 3),
        feed_row(4, "A1", "DV3", 0, error_msg="old fault"),
        feed_row(5, "A1", "DV3", -1, kind="CREDIT"),
        feed_row(6, "A2", "CD1", kind="UNMAPPED"),
        feed_row(7, "A3", "DV4"),
        feed_row(8, "A3", "DV5"),
        feed_row(9, None, "CD1"),
        feed_row(10, "A1", "CD1", customer_number="OTHER."),
        feed_row(11, "A4", "CD1", process_flag="E", error_msg="old fault"),
    ],
    "interface_lines": [
        line(900, "900-1143"),
        line(900, None, 2),
        line(999, "900-1143", context="WEB STORE"),
    ],
    "interface_distributions": [distribution("900-1143")],
}


def snapshot_tables_and_state(books):
    return [
        collect_sorted_tuples(books.read(table))
        for table in (FEED, LINES, DISTRIBUTIONS)
    ], books.state[NEXT_NUMBER]


def fail_on_write(monkeypatch, table, after_successes=0):
    """Simulate a cluster outage by failing one write to the table after `after_successes` successful writes."""
    original_write, attempts = Draft._write, []

    def failing_write(draft, name, *args, **options):
        if name == table:
            attempts.append(name)
            if len(attempts) == after_successes + 1:
                raise ConnectionError("cluster lost")
        return original_write(draft, name, *args, **options)

    monkeypatch.setattr(Draft, "_write", failing_write)


@pytest.fixture(scope="module")
def posted(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("worked")
    source = write_tables(
        base_dir / "source", {**shop.make_master_tables(), **WORKED_EXAMPLE}
    )
    return PostingJob().post(open_books(spark, source, str(base_dir / "books")))


def test_sets_expected_status_for_each_feed_row(posted):
    assert collect_sorted_tuples(
        posted.read(FEED), "sequence_no", "process_flag", "error_msg"
    ) == [
        (1, "Y", None),
        (2, "E", "Invalid Item"),
        (3, "Y", None),
        (4, "Y", "old fault"),
        (5, "Y", None),
        (6, "E", "-Unmapped Trx Type-Invalid AR Trx Type"),
        (7, "E", "Error in getting Accounting Segments From Item"),
        (8, "E", "-Price Not set"),
        (9, "I", None),
        (10, "I", None),
        (11, "E", "old fault"),
    ]


def test_splits_existing_and_new_mixed_invoices_using_shared_counter(posted):
    """The credit is assigned 1000 and A1 1001. A3 consumes 1002 even though both of its lines are rejected."""
    assert collect_sorted_tuples(
        posted.read(LINES), "trx_number", GROUP_KEY, "line_number", "amount"
    ) == [
        (900, None, 2, 61),
        (999, "900-1143", 1, 61),
        (1000, "1000-1013", 1, Decimal("-30.5")),
        (1003, "900-1143", 1, 61),
        (1004, "1001-1145", 3, 60),
        (1005, "1001-1150", 1, 20),
    ]
    assert posted.state[NEXT_NUMBER] == 1006


def test_each_new_line_has_one_distribution_with_derived_account(posted):
    added_df = posted.read_last_added(DISTRIBUTIONS)
    match_columns = (CONTEXT, *ATTRIBUTES, "amount")
    assert collect_sorted_tuples(added_df, *match_columns) == collect_sorted_tuples(
        posted.read_last_added(LINES), *match_columns
    )
    assert posted.read(DISTRIBUTIONS).count() == added_df.count() + 1
    assert collect_sorted_tuples(added_df.filter("amount = 20"), *SEGMENTS) == [
        (
            "R1150.1",
            "R1150.2",
            "C1.3",
            "C1.4",
            "C1.5",
            "C1.6",
            "C1.7",
            "C1.8",
            "R1150.9",
            "21",
        )
    ]


def test_published_files_match_declared_schemas_and_preserve_feed_data(spark, posted):
    for table in (FEED, LINES, DISTRIBUTIONS):
        for folder in posted.tables[table].folders:
            assert (
                spark.read.parquet(f"{posted.location}/{folder}").schema
                == SCHEMAS[table]
            )
    source_feed_df = (
        open_books(spark, posted.source).read(FEED).drop("process_flag", "error_msg")
    )
    assert collect_sorted_tuples(
        posted.read(FEED), *source_feed_df.columns
    ) == collect_sorted_tuples(source_feed_df)


def test_report_is_plain_text_and_includes_unpriced_lines(posted):
    files = Path(posted.location, posted.tables[REPORT].folders[0]).glob("part-*")
    entries = sorted(entry for file in files for entry in file.read_text().splitlines())
    assert entries == ["CD-1-R1150.9", "DV-2-R1145.9", "DV-3-R1013.9", "DV-5-R1143.9"]
    assert collect_sorted_tuples(posted.read(REPORT)) == [(entry,) for entry in entries]


def test_persisted_reports_and_later_runs_can_use_published_books_as_source(
    spark, posted, tmp_path
):
    for _ in range(2):
        journal_df = ledger_journal(spark, posted.location, str(tmp_path))
        assert (
            sum(credit for (credit,) in collect_sorted_tuples(journal_df, "credit"))
            == 61 + 60 + 20
        )
    assert list(tmp_path.glob("runs/*/ledger_journal/period=2023-03-01"))
    assert next_number(read_books(spark, str(tmp_path))) == 1006


def test_failed_run_publishes_nothing_and_reruns_are_idempotent(
    shop_books, monkeypatch, posted
):
    books = shop_books(**WORKED_EXAMPLE)
    fail_on_write(monkeypatch, FEED)
    with pytest.raises(ConnectionError):
        PostingJob().post(books)
    assert list(Path(books.location).glob(f"runs/*/{LINES}*/*.parquet"))
    assert books.latest().version == 0

    restarted = PostingJob().post(books.latest())
    rerun = PostingJob().post(books.latest())
    assert (
        snapshot_tables_and_state(restarted)
        == snapshot_tables_and_state(rerun)
        == snapshot_tables_and_state(posted)
    )
    assert set(restarted.tables[LINES].folders) <= set(rerun.tables[LINES].folders)
    assert restarted.tables[FEED] == rerun.tables[FEED]


def test_retry_after_master_data_fix_posts_valid_rows_as_new_invoice(shop_books):
    rows = [
        feed_row(1),
        feed_row(2, item_number="DV5"),
        feed_row(3, item_number="NOPE"),
    ]
    PostingJob().post(shop_books(sales_feed=rows))
    books = PostingJob(run_time=datetime(2024, 2, 3, 4, 5)).retry(
        shop_books(price_list=[shop.make_price("DV-5", 7)])
    )
    assert collect_sorted_tuples(books.read(FEED), "sequence_no", "process_flag") == [
        (1, "Y"),
        (2, "Y"),
        (3, "E"),
    ]
    assert collect_sorted_tuples(
        books.read(LINES), "trx_number", "line_number", "amount", "creation_date"
    ) == [
        (1, 1, Decimal("30.5"), datetime(2024, 1, 1)),
        (2, 1, 7, datetime(2024, 2, 3, 4, 5)),
    ]


@pytest.mark.parametrize("numbers", [[5, 69, 5], [-1, -1], [63, 63], [1, None]])
def test_rejects_duplicate_or_null_sequence_numbers(spark, numbers):
    df = spark.range(1).select(
        F.explode(F.lit(numbers).cast("array<long>")).alias("sequence_no")
    )
    with pytest.raises(FeedIdentityError):
        check_sequence_numbers(df)


def test_accepts_unique_sequence_numbers_across_block_boundaries(spark):
    check_sequence_numbers(
        spark.range(-200, 200)
        .union(spark.range(2**63 - 99, 2**63 - 1))
        .toDF("sequence_no")
    )


def test_feed_with_duplicate_sequence_numbers_publishes_nothing(shop_books):
    books = shop_books(sales_feed=[feed_row(1), feed_row(1, process_flag="Y")])
    with pytest.raises(FeedIdentityError, match="2 feed row"):
        PostingJob().post(books)
    assert books.latest().version == 0


def test_faulty_pricing_rule_rejects_only_affected_lines(shop_books):
    def apply_faulty_pricing(lines_df):
        prices_sql = "CASE sequence_no WHEN 1 THEN array('2.5') WHEN 2 THEN array('1', '1') WHEN 3 THEN array('free') END"
        return lines_df.withColumns(
            {"price": F.explode(F.expr(prices_sql)), "quantity": F.lit(999)}
        )

    books = PostingJob(pricing=apply_faulty_pricing).post(
        shop_books(sales_feed=[feed_row(n, quantity=2) for n in (1, 2, 3, 4)])
    )
    unpriced = [(n, "-Price Not set") for n in (2, 3, 4)]
    assert collect_sorted_tuples(books.read(FEED), "sequence_no", "error_msg") == [
        (1, None),
        *unpriced,
    ]
    assert collect_sorted_tuples(books.read(LINES), "quantity", "amount") == [(2, 5)]


def test_last_billed_price_with_volume_discounts(spark, shop_books):
    history = [
        line(1, "1-1143", unit_standard_price=99, creation_date=datetime(2023, 1, 1)),
        line(2, "2-1143", unit_standard_price=40),
        line(3, "3-1143", unit_standard_price=None, creation_date=datetime(2023, 9, 1)),
        line(4, "4-1150", inventory_item_id=1, orig_system_bill_customer_id=2),
    ]
    rows = [
        feed_row(1, quantity=24),
        feed_row(2, quantity=25),
        feed_row(3, quantity=-100),
        feed_row(4, "A1", "CD1"),
    ]
    books = shop_books(sales_feed=rows, interface_lines=history, price_list=[])
    assert collect_sorted_tuples(
        post_custom_pricing(spark, books.source),
        "sequence_no",
        "price",
        "error_msg",
        "trx_number",
    ) == [
        (1, 40, None, 5),
        (2, 38, None, 5),
        (3, 36, None, 5),
        (4, None, "-Price Not set", None),
    ]


def test_interrupted_backfill_resumes_without_reposting_months(shop_books, monkeypatch):
    def make_loaded_at_override(month):
        return {"loaded_at": datetime(2023, month, 28)}

    books = shop_books(
        sales_feed=[
            feed_row(1, "B", **make_loaded_at_override(1)),
            feed_row(2, "B", "CD1", **make_loaded_at_override(2)),
            feed_row(3, "B", "DV2", **make_loaded_at_override(2)),
            feed_row(4, "A", "NOPE", **make_loaded_at_override(4)),
            feed_row(5, "B", **make_loaded_at_override(4)),
        ]
    )
    fail_on_write(monkeypatch, FEED, after_successes=1)
    with pytest.raises(ConnectionError):
        backfill(books, PostingJob(), months_per_step=2)
    assert books.latest().state[BACKFILLED_THROUGH] == "2023-02-01"

    backfilled_books = backfill(books.latest(), PostingJob(), months_per_step=2)
    posted_lines_df = get_posted_lines(backfilled_books, DEFAULTS, all_runs=True)
    assert collect_sorted_tuples(
        posted_lines_df, "sequence_no", "run_month", "trx_number", "line_number"
    ) == [
        (1, date(2023, 1, 1), 1, 1),
        (2, date(2023, 2, 1), 4, 1),
        (3, date(2023, 2, 1), 3, 2),
        (5, date(2023, 4, 1), 6, 1),
    ]
    assert collect_sorted_tuples(backfilled_books.read(LINES), "trx_number") == [
        (1,),
        (3,),
        (4,),
        (6,),
    ]
    assert backfill(backfilled_books, PostingJob()).version == backfilled_books.version


def test_backfills_late_arriving_row_for_completed_month(spark, shop_books):
    books = backfill(
        shop_books(
            sales_feed=[feed_row(1), feed_row(2, loaded_at=datetime(2023, 5, 1))]
        ),
        PostingJob(),
    )
    books = backfill(
        merge_delivery(books, create_dataframe(spark, FEED, [feed_row(3)])),
        PostingJob(),
    )
    assert collect_sorted_tuples(
        get_posted_lines(books, DEFAULTS), "sequence_no", "run_month", "trx_number"
    ) == [(3, date(2023, 3, 1), 3)]
    assert books.state[BACKFILLED_THROUGH] == "2023-05-01"


def test_volume_discount_does_not_compound_across_runs(spark, shop_books):
    books = shop_books(interface_lines=[line(1, "1-1143", unit_standard_price=40)])
    for sequence_no, quantity, expected_price in (
        (1, 100, 36),
        (2, 100, 36),
        (3, 1, 40),
    ):
        merge_delivery(
            books.latest(),
            create_dataframe(spark, FEED, [feed_row(sequence_no, quantity=quantity)]),
        )
        post_custom_pricing(spark, books.source, books.location)
        added_df = books.latest().read_last_added(LINES)
        assert collect_sorted_tuples(
            added_df, "unit_standard_price", "unit_selling_price"
        ) == [(40, expected_price)]


def test_retry_of_selected_documents_leaves_others_rejected(spark, shop_books):
    rejected_status = {"process_flag": "E", "error_msg": "old"}
    rows = [
        feed_row(1, "A", **rejected_status),
        feed_row(2, "B", **rejected_status),
        feed_row(3, "B", quantity=0, **rejected_status),
    ]
    books = PostingJob(selection=spark.sql("SELECT 'A'")).retry(
        shop_books(sales_feed=rows)
    )
    statuses = collect_sorted_tuples(
        books.read(FEED), "sequence_no", "process_flag", "error_msg"
    )
    assert statuses == [(1, "Y", None), (2, "E", "old"), (3, "E", "old")]


def test_feed_missing_required_column_publishes_nothing(spark, shop_books):
    books = shop_books(sales_feed=[feed_row(1)])
    path = f"{books.source}/{FEED}.parquet"
    pq.write_table(pq.read_table(path).rename_columns({"quantity": "qty"}), path)
    with pytest.raises(ValueError, match="no column quantity"):
        PostingJob().post(books)
    with pytest.raises(ValueError, match="no column quantity"):
        books.with_inputs(sales_feed=spark.read.parquet(path))
    assert books.latest().version == 0


def test_report_escapes_line_breaks_in_item_codes(spark, shop_books):
    code = "A\r\nB\\n\\"
    books = shop_books(
        sales_feed=[feed_row(1, item_number=code)],
        catalog_items=[shop.make_item(1, code, 3)],
    )
    assert collect_sorted_tuples(
        item_audit_report(spark, books.source, books.location)
    ) == [(f"{code}-R1143.9",)]
    assert (
        sum(
            len(file.read_text().splitlines())
            for file in Path(books.location).glob(f"runs/*/{REPORT}/part-*")
        )
        == 1
    )

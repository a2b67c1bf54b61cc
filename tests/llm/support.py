"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import Counter

from pyspark.sql import functions as F

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va wé zi ño".split()
# Names that operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "text_key group row rank count score kept keep_id fingerprint component_id start length spans matches "
    "token_ids label item_id learned seed text_sha256"
).split()


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def edge_case_rows():
    """Return null, blank and very long texts, null and duplicate IDs, and duplicate rows. IDs start at 9000."""
    rng = random.Random(1)
    duplicate_text = random_text(rng, 50)
    null_id_text = random_text(rng, 60)
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c "),
        (9003, "x"),
        (9004, random_text(rng, 220_000)),
        (9005, "y" * 50_000),
        (9006, duplicate_text),
        (9006, duplicate_text),
        (9007, random_text(rng, 40)),
        (9007, random_text(rng, 40)),
        (None, null_id_text),
        (None, null_id_text),
        (None, random_text(rng, 10)),
        (None, None),
        (9008, "ÉCOLE école 😀 \x00 漢字 ▁mark <s> İß end"),
    ]


def documents(spark, rows, num_partitions=3):
    """Create a documents DataFrame that also has every conflicting column name, a dotted name and a map column."""
    extra_columns = {
        **{name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES},
        "a.b": F.lit(None).cast("int"),
    }
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(
        num_partitions
    )
    return docs.withColumns(
        {**extra_columns, "tags": F.create_map(F.lit("k"), F.col("doc_id"))}
    )


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, label int")


def collect_multiset(df, *columns):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))

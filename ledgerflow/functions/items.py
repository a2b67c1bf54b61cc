"""Item code normalization for matching feed rows to the catalog."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.config import ItemCodeRule
from ledgerflow.functions.text import blank_to_null


def item_key(item_number: Column | str, rule: ItemCodeRule) -> Column:
    """Normalize a feed item code to the catalog format, returning null if the result is empty.

    Trims the code and strips the longest matching packaging suffix. The prefix rule applies only to
    codes without a suffix: ``MD12`` becomes ``D12``, but ``MD12LIT`` becomes ``MD12``.
    """
    code = F.trim(item_number)
    item_key = F.when(
        code.startswith(rule.prefix), F.substr(code, F.lit(rule.prefix_drop + 1))
    ).otherwise(code)
    for suffix_len in sorted({len(suffix) for suffix in rule.suffixes}):
        has_suffix = F.substring(code, -suffix_len, suffix_len).isin(
            [s for s in rule.suffixes if len(s) == suffix_len]
        )
        item_key = F.when(
            has_suffix, F.left(code, F.length(code) - suffix_len)
        ).otherwise(item_key)
    return blank_to_null(item_key)


def strip_hyphens(col_name: str) -> Column:
    """Remove hyphens from a catalog code, returning null if the result is empty."""
    return F.expr(f"nullif(replace(`{col_name}`, '-', ''), '')")


def alphanumeric_code(col_name: str) -> Column:
    """Return the code's ASCII letters and digits in uppercase, or null if it has none."""
    return blank_to_null(F.upper(F.regexp_replace(col_name, "[^A-Za-z0-9]", "")))

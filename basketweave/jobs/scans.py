"""Convert a scan feed with one item per row into transaction files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull

from basketweave.functions.items import is_valid_item
from basketweave.jobs.output import publishing, quarantine, split_valid_invalid
from basketweave.operators.baskets import gather_baskets
from basketweave.plans.measured import checkpoint
from basketweave.sources import text
from basketweave.sources.files import Location


def scan_checks() -> dict[str, Column]:
    """Return the conditions that make a scan invalid, keyed by rejection reason."""
    return {
        "basket_id is null": isnull("basket_id"),
        "item is null or empty": expr("coalesce(item, '') = ''"),
        "item holds white space": ~is_valid_item("item"),
    }


def clean_scans(scans: DataFrame) -> DataFrame:
    """Return the valid scans with their revenue in ``cents``, deduplicating redelivered rows."""
    valid_df, _ = split_valid_invalid(scans, scan_checks())
    cents_sql = "bigint(quantity) * unit_cents AS cents"
    return valid_df.selectExpr(
        "scan_id", "basket_id", "item", "quantity", cents_sql
    ).distinct()


def export_scans(scans: DataFrame, output_path: str) -> DataFrame:
    """Write one line per basket to ``baskets/`` and the invalid scans to ``quarantine/``.

    Returns the baskets with their ids, which are not written to the files.
    """
    with publishing(Location(scans.sparkSession, output_path)) as staging:
        baskets = checkpoint(gather_baskets(quarantine(scans, scan_checks(), staging)))
        text.write_baskets(baskets, (staging / "baskets").path)
    return baskets

"""Conflict resolution between record versions, so that corrections are idempotent and order-independent.

Uploads always take precedence over the regular feed. Ties are broken by latest delivery time, then highest source id,
then highest line number.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quakelight.functions.columns import with_columns, aggregate_by
from quakelight.operators.readings import nan_to_null

PRECEDENCE_COLUMNS = ("from_upload", "delivered_at", "source_id", "line_no")


def feed_to_versions(
    feed_df: DataFrame, columns: Sequence[str], source_id_expr: str = "0L"
) -> DataFrame:
    """Convert regular feed rows to record versions. Measures in ``columns`` that the feed lacks are set to null."""
    value_exprs = [
        name if name in feed_df.columns else f"double(NULL) AS {name}"
        for name in columns
    ]
    return nan_to_null(feed_df).selectExpr(
        *value_exprs,
        "false AS from_upload",
        "received_at AS delivered_at",
        f"{source_id_expr} AS source_id",
        "0 AS line_no",
        "true AS in_feed",
    )


def uploads_to_versions(upload_lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert accepted upload lines to record versions."""
    return upload_lines.selectExpr(
        *columns,
        "true AS from_upload",
        "uploaded_at AS delivered_at",
        "file_id AS source_id",
        "line_no",
        "false AS in_feed",
    )


def winning_versions(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate to the highest-precedence version per key, preserving its null values.

    ``in_feed`` indicates whether any version of the key came from the feed.
    """
    value_columns = [
        name
        for name in versions.columns
        if name not in (*key, *PRECEDENCE_COLUMNS, "in_feed")
    ]
    winner_expr = f"max(struct({', '.join((*PRECEDENCE_COLUMNS, *value_columns))}))"
    # This is a sort-based aggregate, which is fastest with the most granular key first.
    winners_df = aggregate_by(
        versions, reversed(key), _winner=winner_expr, in_feed="max(in_feed)"
    )
    return winners_df.select(*key, "_winner.*", "in_feed")


def detect_feed_changes(
    feed_df: DataFrame, stored_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the records that the feed's :func:`winning_versions` insert or update, ready to upsert.

    Detection does not use a delivery-time watermark, so late-arriving rows are never missed. A row that the feed has
    rewritten with the same id and delivery time replaces the stored version.
    """
    version_expr = f"struct({', '.join(name for name in stored_df.columns if name not in (*key, 'in_feed'))})"
    joined_df = feed_df.selectExpr(*key, f"{version_expr} AS new").join(
        stored_df.selectExpr(*key, f"{version_expr} AS old", "in_feed"),
        list(key),
        "left",
    )
    new_rank, old_rank = (
        f"struct({', '.join(f'{side}.{name}' for name in PRECEDENCE_COLUMNS)})"
        for side in ("new", "old")
    )
    resolved_df = with_columns(
        joined_df, winner=f"IF(old IS NULL OR {new_rank} >= {old_rank}, new, old)"
    )
    return resolved_df.where("winner IS DISTINCT FROM old OR NOT in_feed").selectExpr(
        *key, "winner.*", "true AS in_feed"
    )


def add_upsert_outcome(winners_df: DataFrame) -> DataFrame:
    """Replace the version metadata with ``outcome``: 'kept' from the feed, or 'inserted' or 'updated' by an upload."""
    outcome_expr = "CASE WHEN NOT from_upload THEN 'kept' WHEN in_feed THEN 'updated' ELSE 'inserted' END"
    return with_columns(winners_df, outcome=outcome_expr).drop(
        *PRECEDENCE_COLUMNS, "in_feed"
    )

"""Group WARC records into captures: a response with its related request and metadata records.

Crawlers differ in which record references which in ``WARC-Concurrent-To``, and may write them to different files.
Links are therefore resolved in both directions by joining on record ids, independently of record order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelight.functions.columns import with_columns, aggregate_by
from quakelight.llm.tables import checkpoint

MAX_RELATED_PER_ROW = 1000

_IS_RESPONSE = "record_type IN ('response', 'revisit', 'resource')"
_IS_RELATED_RECORD = "record_type IN ('request', 'metadata')"


def assemble_captures(
    records: DataFrame, companions_per_row: int = MAX_RELATED_PER_ROW
) -> DataFrame:
    """Return one nested row per capture: ``capture_id``, ``part``, ``response``, ``requests`` and ``metadata``.

    ``records`` requires ``record_id``, ``record_type`` and ``concurrent_to``; each record is nested with all its
    columns. Each response, revisit or resource record defines a capture with the same id. A request or metadata record
    is assigned to a directly linked capture, or failing that to one two hops away; ties go to the smallest id.

    Records whose response is missing form a capture with a null ``response``. Records are deduplicated by id, and
    those with a null id or any other type are dropped. A capture with more than ``companions_per_row`` request and
    metadata records is split into rows of roughly that size, numbered by ``part``, which is otherwise 0.
    """
    valid_records = records.where(
        f"record_id IS NOT NULL AND ({_IS_RESPONSE} OR {_IS_RELATED_RECORD})"
    )
    nested = checkpoint(
        valid_records.selectExpr(
            "record_id", "record_type", "concurrent_to", "struct(*) AS record"
        )
    )
    responses = aggregate_by(
        nested.where(_IS_RESPONSE), ["record_id"], response="first(record)"
    )
    related_records = nested.where(_IS_RELATED_RECORD).dropDuplicates(["record_id"])

    grouped = related_records.join(
        _assign_capture_parts(nested, companions_per_row), "record_id"
    ).groupBy("capture_id", "part")
    related_by_capture = grouped.agg(
        _collect_records("request", "requests"),
        _collect_records("metadata", "metadata"),
    )
    captures = responses.withColumnRenamed("record_id", "capture_id").join(
        related_by_capture, "capture_id", "full"
    )
    return captures.selectExpr(
        "capture_id",
        "coalesce(part, 0) AS part",
        "response",
        "coalesce(requests, array()) AS requests",
        "coalesce(metadata, array()) AS metadata",
    )


def _assign_capture_parts(records: DataFrame, companions_per_row: int) -> DataFrame:
    """Assign a ``capture_id`` and ``part`` to each request and metadata record. The joins carry only ids."""
    references = records.selectExpr("record_id", "explode(concurrent_to) AS other")
    links = references.selectExpr(
        "stack(2, record_id, other, other, record_id) AS (record_id, other)"
    )
    response_links = checkpoint(
        links.join(
            records.where(_IS_RESPONSE).selectExpr("record_id AS other"),
            "other",
            "left_semi",
        )
    )
    direct_matches = aggregate_by(
        response_links, ["record_id"], capture_id="min(other)"
    )
    candidate_dfs = [
        direct_matches.selectExpr("record_id", "1 AS rank", "capture_id"),
        links.join(direct_matches.withColumnRenamed("record_id", "other"), "other")
        .where("record_id != capture_id")
        .selectExpr("record_id", "2 AS rank", "capture_id"),
        records.where(_IS_RELATED_RECORD).selectExpr(
            "record_id", "3 AS rank", "coalesce(array_min(concurrent_to), record_id)"
        ),
    ]
    candidates = candidate_dfs[0].union(candidate_dfs[1]).union(candidate_dfs[2])
    assignments = checkpoint(
        aggregate_by(
            candidates,
            ["record_id"],
            capture_id="min(struct(rank, capture_id)).capture_id",
        )
    )
    oversized_captures = aggregate_by(
        assignments, ["capture_id"], parts=f"ceil(count(*) / {companions_per_row})"
    ).where("parts > 1")
    with_part_counts = assignments.join(
        checkpoint(oversized_captures), "capture_id", "left"
    )
    return with_columns(
        with_part_counts,
        part="CAST(pmod(xxhash64(record_id), coalesce(parts, 1)) AS INT)",
    ).drop("parts")


def _collect_records(record_type: str, alias: str) -> Column:
    """Collect a group's records of the given type into an array sorted by record id."""
    collect_expr = f"collect_list(IF(record_type = '{record_type}', record, NULL))"
    return F.expr(
        f"array_sort({collect_expr}, (a, b) -> IF(a.record_id < b.record_id, -1, 1))"
    ).alias(alias)

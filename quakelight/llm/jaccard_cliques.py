"""Detect cliques of near-duplicates in large candidate groups without pairwise comparison.

A group's consensus set contains the shingles found in a majority of its sets. Two sets that contain ``a`` and ``b``
of the ``c`` consensus shingles overlap in at least ``a + b - c``. If a set meets the threshold when this bound is
applied to itself, it also meets it with every other such set. These sets form a clique, so their link counts follow
from the clique size alone.
"""

from fractions import Fraction

from pyspark.sql import DataFrame

from quakelight.functions.columns import aggregate_by
from quakelight.llm.tables import checkpoint


def find_cliques(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each clique member with the clique's smallest id as ``root`` and its ``n_links`` within the clique.

    ``candidates`` has one row per set, with its group key ``anchor`` and group size ``n_sets``. A consensus set is less
    than twice the mean set size, and its counts are pre-aggregated before the shuffle, so no task holds a whole group.
    """
    occurrences = candidates.selectExpr(
        "anchor", "n_sets", "explode(shingles) AS shingle"
    )
    majority_shingles = aggregate_by(
        occurrences, ["anchor", "n_sets", "shingle"], n="count(*)"
    ).where("2 * n > n_sets")
    consensus_sets = checkpoint(
        aggregate_by(majority_shingles, ["anchor"], centre="collect_list(shingle)")
    )

    min_overlap = "(2L * size(array_intersect(shingles, centre)) - size(centre))"
    meets_threshold = f"{min_overlap} * {threshold.numerator + threshold.denominator} >= 2 * n_shingles * {threshold.numerator}"
    members = checkpoint(
        candidates.join(consensus_sets, "anchor")
        .where(meets_threshold)
        .select("anchor", "doc_id", "copies")
    )
    cliques = checkpoint(
        aggregate_by(members, ["anchor"], root="min(doc_id)", n_docs="sum(copies)")
    )
    return members.join(cliques, "anchor").selectExpr(
        "doc_id", "root", "n_docs - copies AS n_links"
    )

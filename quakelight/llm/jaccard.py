"""Exact Jaccard similarity self-join on word shingles, using prefix filtering under multiple global orderings.

Under any global ordering of shingles, two sets that meet the threshold must share a shingle in their prefixes (the
first few shingles of each). A pair is therefore a candidate only if it passes the prefix filter under every ordering.
The smaller set of a pair can have fewer unmatched shingles, so the shared shingle must fall in roughly the first half
of its prefix, called the head. Texts that share only boilerplate overlap outside their heads and are never paired.

1. Deduplicate documents with identical sets into equivalence classes, so exact duplicates add no further cost.
2. Prune classes whose unique shingles fill the entire prefix, since they cannot match. Merge the remaining classes
   that differ only in unique shingles, such as the same page with different timestamps, into one family.
3. Order shingles by ascending frequency (the first ordering). Partition families with overlapping prefixes into
   blocks of bounded size; each pair of blocks that share a prefix shingle forms a tile. For groups larger than one
   block, an overlap bound first identifies a clique of near-duplicates, whose blocks need no tiles with each other.
4. In each tile, intersect the filters of all orderings, verify the remaining candidates, and emit edge counts and a
   spanning forest instead of pairs. This avoids materialising all pairs of a large near-duplicate cluster.
5. Compute the connected components of those forests to obtain the clusters.

Shingles are compared by 64-bit hash, and whole sets by 128-bit hash.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from quakelight.functions.columns import with_columns, aggregate_by
from quakelight.llm.batches import iter_text_slices
from quakelight.llm.jaccard_cliques import find_cliques
from quakelight.llm.jaccard_screen import count_unique_shingles
from quakelight.llm.jaccard_tiles import link_tiles
from quakelight.llm.tables import checkpoint, repartition_if_small
from quakelight.llm.words import shingle_sets
from quakelight.operators.components import connected_components, replace_with_root

SETS_PER_BLOCK = 512
SHINGLES_PER_BLOCK = 400_000


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    num_orderings: int = 3,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Link documents with a Jaccard similarity of at least ``threshold``, and cluster them by connected component.

    Returns one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the smallest id in the component) and
    ``n_links`` (the number of other documents directly linked to it). The threshold is inclusive. Only ASCII letters
    are lowercased, and a text shorter than a shingle counts as one shingle. A text that is null or has no words has an
    empty set and no links. Rows with a null id are dropped. Rows with the same id are treated as one document, using
    the largest of their sets. ``num_orderings`` and ``block_sets`` do not affect the result.
    """
    if not 0 < threshold <= 1 or min(shingle_words, num_orderings, block_sets) < 1:
        raise ValueError(
            "the threshold must lie in (0, 1], and all sizes must be positive"
        )
    threshold_ratio = Fraction(threshold).limit_denominator(10_000)
    texts = repartition_if_small(
        docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").where(
            "doc_id IS NOT NULL"
        )
    )

    doc_stats = aggregate_by(
        _compute_shingles(texts, shingle_words, with_shingles=False),
        ["doc_id"],
        largest="max(struct(n_shingles, fingerprint))",
        n_rows="count(*)",
    )
    doc_fingerprints = checkpoint(doc_stats.select("doc_id", "largest.*", "n_rows"))
    classes = checkpoint(
        aggregate_by(
            doc_fingerprints.where("n_shingles > 0"),
            ["fingerprint", "n_shingles"],
            doc_id="min(doc_id)",
            n_rows="min_by(n_rows, doc_id)",
            copies="count(*)",
        )
    )

    total_shingles = doc_fingerprints.selectExpr(
        "coalesce(sum(n_shingles * n_rows), 0)"
    ).first()[0]
    unique_counts = count_unique_shingles(
        texts, shingle_words, threshold_ratio, total_shingles
    )
    # For a duplicated id, the unique shingle count is summed over all of its rows, so it cannot be used for pruning.
    candidate_classes = checkpoint(
        with_columns(
            classes.join(unique_counts, "doc_id", "left"),
            least_overlap=_min_shingle_count(threshold_ratio),
        )
        .where("n_rows > 1 OR n_shingles - coalesce(n_own, 0) >= least_overlap")
        .select("doc_id", "fingerprint", "n_shingles", "copies", "least_overlap")
    )

    ranked = _rank_shingles_by_frequency(texts, candidate_classes, shingle_words)
    family_keys = ["family", "n_shingles", "prefix", "shingles"]
    families = checkpoint(
        aggregate_by(ranked, family_keys, doc_id="min(doc_id)", copies="sum(copies)")
    )
    edges = _find_family_edges(families, threshold_ratio, num_orderings, block_sets)
    return _expand_to_documents(
        doc_fingerprints,
        classes,
        _find_class_components(ranked, families, edges, threshold_ratio),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, preserving all columns.

    Rows with a null id are dropped. Among rows with the same id, the one with the longest text is kept.
    """
    clusters = cluster_near_duplicates(docs, threshold, shingle_words)
    rows = docs.selectExpr("doc_id", "struct(*) AS row")
    representatives = rows.join(
        clusters.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi"
    )
    row_number_expr = "row_number() OVER (PARTITION BY doc_id ORDER BY octet_length(row.text) DESC, xxhash64(row.text))"
    return (
        with_columns(representatives, place=row_number_expr)
        .where("place = 1")
        .select("row.*")
    )


def _min_shingle_count(ratio: Fraction) -> str:
    """Return a SQL expression for ``ceil(n_shingles * ratio)``."""
    return f"((n_shingles * {ratio.numerator} + {ratio.denominator - 1}) DIV {ratio.denominator})"


def _compute_shingles(
    texts: DataFrame, shingle_words: int, with_shingles: bool
) -> DataFrame:
    """Replace ``text`` with the size and fingerprint of its shingle set, and optionally the set itself."""
    schema = (
        texts.drop("text")
        .schema.add("n_shingles", "long")
        .add("fingerprint", "binary")
        .toDDL()
    )
    shingle_fn = partial(
        _shingle_batches, shingle_words=shingle_words, with_shingles=with_shingles
    )
    return texts.mapInArrow(
        shingle_fn, f"{schema}, shingles array<bigint>" if with_shingles else schema
    )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int, with_shingles: bool
):
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            sets = shingle_sets(texts, shingle_words)
            columns = {
                name: batch[name][rows] for name in batch.column_names if name != "text"
            }
            columns["n_shingles"] = sets.lengths
            columns["fingerprint"] = pa.array(
                [xxhash.xxh3_128_digest(row) for row in sets.rows()], pa.binary()
            )
            if with_shingles:
                columns["shingles"] = sets._replace(
                    values=sets.values.view(np.int64)
                ).as_lists()
            yield pa.record_batch(columns)


def _rank_shingles_by_frequency(
    texts: DataFrame, classes: DataFrame, shingle_words: int
) -> DataFrame:
    """Return each class's shared ``shingles`` by ascending frequency, and how many of them are in its ``prefix``.

    A shingle unique to one class sorts first under every ordering and is in no intersection, so it only shortens the
    prefix. Classes with the same size and shared shingles belong to one ``family`` and have the same matches.
    """
    class_fingerprints = classes.selectExpr("doc_id", "fingerprint AS wanted").hint(
        "shuffle_hash"
    )
    shingled = _compute_shingles(
        texts.join(class_fingerprints, "doc_id"), shingle_words, with_shingles=True
    )
    sets = checkpoint(
        shingled.where("fingerprint = wanted").select("doc_id", "shingles")
    )
    occurrences = sets.selectExpr("doc_id", "explode(shingles) AS shingle")
    frequencies = checkpoint(
        aggregate_by(occurrences, ["shingle"], frequency="count(*)").where(
            "frequency > 1"
        )
    )
    shared_shingles = aggregate_by(
        occurrences.join(frequencies, "shingle").repartition("doc_id"),
        ["doc_id"],
        shingles="array_distinct(sort_array(collect_list(struct(frequency, shingle))).shingle)",
    )
    ranked = with_columns(
        shared_shingles.join(classes, "doc_id"),
        prefix="size(shingles) - least_overlap + 1",
        family="struct(n_shingles, size(shingles) AS n_shared, xxhash64(shingles), xxhash64(1, shingles))",
    )
    return checkpoint(ranked.where("prefix > 0").drop("fingerprint", "least_overlap"))


def _find_family_edges(
    families: DataFrame, threshold: Fraction, num_orderings: int, block_sets: int
) -> DataFrame:
    """Return each family's link count and smallest reachable id for every clique or tile in which it has links."""
    anchored = _assign_anchors(families, threshold)
    skewed_families = anchored.join(
        _find_skewed_keys(anchored, ["anchor"], block_sets), "anchor"
    ).select("doc_id", "anchor", "n_sets")
    cliques = find_cliques(families.join(skewed_families, "doc_id"), threshold)
    tiles = _replicate_to_tiles(families, _assign_blocks(anchored, cliques, block_sets))
    return checkpoint(link_tiles(tiles, threshold, num_orderings).unionByName(cliques))


def _assign_anchors(families: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the families with overlapping prefixes, each with an ``anchor``: the smallest id sharing a prefix shingle.

    A shingle counts as overlap only if it is ``in_head`` for at least one family.
    """
    with_head = with_columns(
        families,
        head=f"size(shingles) - {_min_shingle_count(2 * threshold / (1 + threshold))} + 1",
    )
    exploded = with_head.selectExpr(
        "*", "posexplode(slice(shingles, 1, prefix)) AS (place, shingle)"
    )
    prefixes = exploded.selectExpr(
        "doc_id", "n_shingles", "shingle", "place < head AS in_head"
    )
    shingle_stats = aggregate_by(
        prefixes,
        ["shingle"],
        anchor="min(doc_id)",
        meets="count(*) > 1 AND bool_or(in_head)",
    )
    shingle_anchors = checkpoint(shingle_stats.where("meets").drop("meets"))
    return checkpoint(
        aggregate_by(
            prefixes.join(shingle_anchors, "shingle").repartition("doc_id"),
            ["doc_id", "n_shingles"],
            anchor="min(anchor)",
            shared_prefix="collect_list(struct(shingle, in_head))",
        )
    )


def _find_skewed_keys(
    anchored: DataFrame, keys: list[str], block_sets: int
) -> DataFrame:
    """Return the ``keys`` values too large for one block, with their family (``n_sets``) and block (``slices``) counts."""
    num_slices_expr = f"ceil(greatest(count(*) / {block_sets}, sum(n_shingles) / {SHINGLES_PER_BLOCK}))"
    return checkpoint(
        aggregate_by(anchored, keys, n_sets="count(*)", slices=num_slices_expr).where(
            "slices > 1"
        )
    )


def _assign_blocks(
    anchored: DataFrame, cliques: DataFrame, block_sets: int
) -> DataFrame:
    """Assign each family a ``block`` based on its anchor and ``clique`` (if any), salting skewed keys."""
    keys = ["anchor", "in_clique"]
    with_roots = anchored.join(cliques.select("doc_id", "root"), "doc_id", "left")
    with_clique_flag = with_columns(with_roots, in_clique="root IS NOT NULL")
    return checkpoint(
        with_clique_flag.join(
            _find_skewed_keys(with_clique_flag, keys, block_sets), keys, "left"
        ).selectExpr(
            "doc_id",
            "shared_prefix",
            "IF(in_clique, xxhash64(root), NULL) AS clique",
            "xxhash64(anchor, in_clique, pmod(xxhash64(doc_id), coalesce(slices, 1))) AS block",
        )
    )


def _replicate_to_tiles(families: DataFrame, blocks: DataFrame) -> DataFrame:
    """Replicate each family to every tile (``low``, ``high``) that includes its ``block``.

    Blocks are joined via their ``unit`` (the clique if any, else the block itself) to avoid pairs within a clique.
    """
    block_shingles = blocks.selectExpr(
        "inline(shared_prefix)", "block", "nvl(clique, block) AS unit"
    ).distinct()
    other_shingles = block_shingles.selectExpr(
        "shingle", "block AS other", "unit AS other_unit"
    )
    unit_matches = (
        block_shingles.where("in_head")
        .join(other_shingles.drop("other").distinct(), "shingle")
        .where("unit != other_unit")
    )
    block_matches = unit_matches.join(other_shingles, ["shingle", "other_unit"])
    block_pairs = checkpoint(
        block_matches.selectExpr(
            "stack(2, block, other, other, block) AS (block, other)"
        ).distinct()
    )
    diagonal_tiles = blocks.where("clique IS NULL").selectExpr(
        "doc_id", "block", "block AS other"
    )
    off_diagonal_tiles = blocks.select("doc_id", "block").join(block_pairs, "block")
    replicated = families.drop("family").join(
        diagonal_tiles.unionByName(off_diagonal_tiles), "doc_id"
    )
    return with_columns(
        replicated, low="least(block, other)", high="greatest(block, other)"
    ).drop("other")


def _find_class_components(
    ranked: DataFrame, families: DataFrame, edges: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``component_id`` and ``n_links`` for each class linked to another, within or outside its family."""
    components = connected_components(
        edges.where("root != doc_id").selectExpr("root AS a", "doc_id AS b")
    )
    with_link_counts = families.join(
        aggregate_by(edges, ["doc_id"], outside="sum(n_links)"), "doc_id", "left"
    )
    family_components = replace_with_root(
        with_link_counts, "doc_id", components
    ).selectExpr(
        "family",
        "doc_id AS component_id",
        "copies AS relatives",
        "coalesce(outside, 0) AS outside",
    )
    union_size = "2 * family.n_shingles - family.n_shared"
    meets_threshold = f"family.n_shared * {threshold.denominator}L >= ({union_size}) * {threshold.numerator}"
    class_components = ranked.select("doc_id", "family", "copies").join(
        checkpoint(family_components), "family"
    )
    linked_classes = with_columns(
        class_components,
        n_links=f"outside + IF({meets_threshold}, relatives - copies, 0)",
    ).where("n_links > 0")
    return checkpoint(linked_classes.select("doc_id", "component_id", "n_links"))


def _expand_to_documents(
    doc_fingerprints: DataFrame, classes: DataFrame, linked_classes: DataFrame
) -> DataFrame:
    """Propagate each class's component and link count to its documents."""
    class_components = classes.join(linked_classes, "doc_id", "left").selectExpr(
        "fingerprint",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
    )
    return doc_fingerprints.join(
        checkpoint(class_components.where("n_links > 0")), "fingerprint", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )

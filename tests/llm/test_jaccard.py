"""Tests for the Jaccard similarity join, checked against a brute-force pairwise comparison."""

import math
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quakelight.llm.batches import Ragged, iter_text_slices
from quakelight.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from quakelight.llm.jaccard_cliques import find_cliques
from quakelight.llm.jaccard_screen import count_unique_shingles
from quakelight.llm.jaccard_tiles import link_tiles, prefix_candidates
from quakelight.llm.words import shingle_sets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    lower_ascii,
    make_random_text,
    split_words,
)


def make_shingles(text: str | None, size: int = 5) -> set[tuple[str, ...]]:
    words = split_words(lower_ascii(text))
    return (
        {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, 1))
        }
        if words
        else set()
    )


def brute_force_duplicate_groups(
    texts: dict[int, str | None], threshold: Fraction, size: int
) -> set[tuple[int, ...]]:
    shingles = {doc_id: make_shingles(text, size) for doc_id, text in texts.items()}
    clusters = {doc_id: {doc_id} for doc_id in texts}
    degrees = dict.fromkeys(texts, 0)
    for a, b in combinations(texts, 2):
        if shingles[a] and (overlap := len(shingles[a] & shingles[b])) >= threshold * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                clusters[a] | clusters[b],
            )
            clusters.update(dict.fromkeys(merged, merged))
    return {
        (doc_id, len(shingles[doc_id]), min(clusters[doc_id]), degrees[doc_id])
        for doc_id in texts
    }


def make_adversarial_texts() -> list[str | None]:
    base_text = make_random_text(1, 120)
    shared_prefix = make_random_text(2, 90)
    long_text = make_random_text(3, 60_000)
    chain_words = make_random_text(4, 700).split()
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "one two three",
        *[base_text] * 30,
        base_text.upper(),
        *(replace_random_words(base_text, seed, 1 + seed % 3) for seed in range(70)),
        *(
            f"{shared_prefix} {make_random_text(seed, 2 * seed - 195)}"
            for seed in range(100, 130)
        ),
        *(f"{make_random_text(6, 60)} stamp{i % 9}" for i in range(12)),
        *(
            f"{make_random_text(7, 60)} {make_random_text(seed, 10)}"
            for seed in range(200, 204)
        ),
        *(
            f"{make_random_text(8, 60)} {make_random_text(seed, 10 * (seed > 300))}"
            for seed in range(300, 304)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 600, 10)),
        *(
            " ".join(make_random_text(5, 54).split()[:length])
            for length in (54, 44, 35)
        ),
        *(
            f"{make_random_text(9, 84)} {make_random_text(400 + i // 2, 10 + i % 2)}"
            for i in range(6)
        ),
        long_text,
        replace_random_words(long_text, 0, 1000),
        replace_random_words(long_text, 1, 2000),
        "la " * 500,
        "la " * 5,
    ]


@pytest.mark.parametrize(
    ("threshold", "size", "orders"), [(Fraction(4, 5), 5, 3), (Fraction(1, 3), 2, 2)]
)
def test_clusters_and_link_counts_match_brute_force(documents, threshold, size, orders):
    texts = {
        i * 7919 % 1009 - 500: text for i, text in enumerate(make_adversarial_texts())
    }
    result = cluster_near_duplicates(
        documents(texts.items()), float(threshold), size, orders, block_sets=16
    )
    assert sorted(map(tuple, result.collect())) == sorted(
        brute_force_duplicate_groups(texts, threshold, size)
    )


def test_pages_differing_only_by_timestamp_skip_pairwise_comparison(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", f"concat('{make_random_text(1, 20)} ', id) AS text"
    )
    assert cluster_near_duplicates(docs, block_sets=1).drop(
        "doc_id"
    ).distinct().collect() == [(17, 0, 29_999)]


@pytest.fixture
def tiled_rows(monkeypatch) -> list[int]:
    """Record the number of rows that each join passes to ``link_tiles``."""
    counts = []

    def link_tiles_spy(tiles, *args):
        counts.append(tiles.count())
        return link_tiles(tiles, *args)

    monkeypatch.setattr("quakelight.llm.jaccard.link_tiles", link_tiles_spy)
    return counts


def test_clique_members_are_compared_only_with_non_members(documents, tiled_rows):
    base_text = make_random_text(1, 300)
    texts = [
        *(replace_random_words(base_text, seed, 2) for seed in range(400)),
        *(replace_random_words(base_text, seed, 5) for seed in (400, 401, 402)),
    ]
    result = cluster_near_duplicates(
        documents(enumerate(texts)), block_sets=4
    ).collect()
    assert sorted(map(tuple, result)) == sorted(
        brute_force_duplicate_groups(dict(enumerate(texts)), Fraction(4, 5), 5)
    )
    assert tiled_rows[0] < 4 * len(texts)


def test_pages_sharing_only_a_template_are_not_candidate_pairs(documents, tiled_rows):
    texts = [
        f"{make_random_text(0, 204)} {make_random_text(1 + i // 2, 34 + i % 2)}"
        for i in range(200)
    ]
    result = cluster_near_duplicates(
        documents(enumerate(texts)), block_sets=4
    ).collect()
    assert sorted(map(tuple, result)) == sorted(
        brute_force_duplicate_groups(dict(enumerate(texts)), Fraction(4, 5), 5)
    )
    assert tiled_rows == [len(texts)]


def test_clique_includes_sets_at_the_bound_and_excludes_those_beyond(table):
    centre = list(range(20))
    # Two sets each missing two different shingles share 16 of 20; a third missing or one extra shingle exceeds the bound.
    sets = {
        1: (centre, 20),
        2: (centre[2:], 18),
        3: (centre[:-2], 18),
        4: (centre[3:], 17),
        5: (centre[:-2], 19),
    }
    candidates = table(
        [
            (doc_id, shingles, size, doc_id, 1, len(sets))
            for doc_id, (shingles, size) in sets.items()
        ],
        "doc_id bigint, shingles array<bigint>, n_shingles bigint, copies bigint, anchor bigint, n_sets bigint",
    )
    assert sorted(find_cliques(candidates, Fraction(4, 5)).collect()) == [
        (1, 1, 5),
        (2, 1, 4),
        (3, 1, 3),
    ]


def test_keeps_one_row_per_cluster_regardless_of_ids_and_extra_columns(table):
    text = make_random_text(1, 80)
    other_text = make_random_text(2, 80)
    rows = [
        (None, text),
        (5, text),
        (5, text),
        (5, make_random_text(3, 70)),
        (7, replace_random_words(text, 0, 1)),
    ]
    rows += [(8, other_text), (9, None), (10, "")]
    docs = table(
        [(*row, "own", -1) for row in rows],
        "doc_id bigint, text string, row string, component_id int",
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(map(tuple, deduplicated.collect())) == [
        (*row, "own", -1) for row in [(5, text), *rows[-3:]]
    ]


def test_prefilter_identifies_unique_texts_and_never_overcounts(documents, monkeypatch):
    monkeypatch.setattr("quakelight.llm.jaccard_screen.HELD_SHINGLES", 50)
    texts = [
        make_random_text(1, 300),
        make_random_text(2, 300),
        make_random_text(2, 300),
        f"{make_random_text(2, 300)} {make_random_text(3, 30)}",
    ]
    unique_counts = dict(
        count_unique_shingles(
            documents(enumerate(texts)), 5, Fraction(4, 5), 1200
        ).collect()
    )
    assert unique_counts.keys() == {0, 3}
    assert 296 // 5 < unique_counts[0] <= 296 and unique_counts[3] <= 30


def test_extra_orderings_prune_false_positives_and_keep_true_pairs():
    rng = np.random.default_rng(0)
    sets = [[0, *rng.integers(1, 2**60, 49)] for _ in range(40)]
    sets.append([*sets[0][:46], 1, 2, 3, 4])
    ragged = Ragged.of_lengths(np.array(sets, np.uint64).ravel(), [50] * 41)
    row_indices = np.arange(41)
    prefix_lengths = np.full(41, 50 - math.ceil(0.8 * 50) + 1)
    with_one_order, with_three_orders = (
        np.triu(
            prefix_candidates(ragged, prefix_lengths, row_indices, row_indices, orders),
            1,
        )
        for orders in (1, 3)
    )
    assert with_one_order.sum() == 41 * 40 // 2
    assert with_three_orders[0, 40] and with_three_orders.sum() < 20


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAbé \n\x00 ", max_size=60)),
    st.integers(1, 5),
    st.integers(1, 200),
)
def test_hashing_preserves_shingle_set_sizes_and_overlaps(texts, size, slice_bytes):
    slices = iter_text_slices(
        pa.array(["skipped", *texts], pa.string())[1:], slice_bytes
    )
    hashed = [
        row.tolist()
        for _, text_slice in slices
        for row in shingle_sets(text_slice, size).rows()
    ]
    expected = [make_shingles(text, size) for text in texts]
    assert list(map(len, hashed)) == list(map(len, expected))
    for a, b in combinations(range(len(texts)), 2):
        assert len(set(hashed[a]) & set(hashed[b])) == len(expected[a] & expected[b])


def test_rejects_invalid_threshold(documents):
    with pytest.raises(ValueError, match="threshold"):
        cluster_near_duplicates(documents([]), threshold=0)

"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import re

import pytest

from quakelight.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, lower_ascii, make_random_text
from tests.support.plans import get_physical_plan

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = make_random_text(1, 25)
BENCHMARK = [
    (10, QUESTION),
    (10, QUESTION),
    (9, " ".join(QUESTION.split()[5:18])),
    (2, "Été, 42: ΣΑΣ?"),
    (3, "ho ho"),
    (4, "?!"),
    (5, None),
    (None, "nameless item"),
    (6, "ho ho hum ho"),
    (7, " ".join(QUESTION.split()[:7])),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    QUESTION,
    QUESTION.upper().replace(" ", "_-\n"),
    " ".join(QUESTION.split()[:9]),
    " ".join(QUESTION.split()[:10]),
    f"{make_random_text(2, 40_000)} {QUESTION} between {QUESTION}",
    "ÉTé (42) ΣΑΣ",
    "été 42 σας",
    "ho",
    "ho ho ho hum ho ho",
    "a nameless item",
]


def search(text: str | None) -> tuple[int, set[int], list[int]]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in BENCHMARK:
        length = min(len(item := tokenize(item)), 10)
        ngrams = (
            {
                tuple(item[start : start + length])
                for start in range(len(item) - length + 1)
            }
            if item
            else set()
        )
        for start in (
            start
            for start in range(len(words))
            if tuple(words[start : start + length]) in ngrams
        ):
            hit_positions.update(range(start, start + length))
            item_ids.add(item_id)
    return len(words), hit_positions, sorted(item_ids - {None})


@pytest.mark.parametrize(
    "broadcast_bytes", [10**6, 1000, 0], ids=["broadcast", "hashes_only", "shuffled"]
)
def test_hits_match_brute_force_search(table, documents, broadcast_bytes):
    docs = documents([*enumerate(TEXTS), (8, QUESTION)])
    result = find_contamination(
        docs, table(BENCHMARK, ITEMS_SCHEMA), broadcast_bytes=broadcast_bytes
    )
    for row, text in zip(result.orderBy("doc_id").collect(), TEXTS, strict=True):
        hit_positions = {
            position for start, end in row.spans for position in range(start, end)
        }
        assert (row.n_words, hit_positions, row.item_ids) == search(text)
        assert row.n_hit == len(hit_positions) and all(
            end not in hit_positions for _, end in row.spans
        )


def test_finds_short_items_of_any_length_at_any_position(table, documents):
    items = [
        (length, f"first {make_random_text(length, length - 1)}")
        for length in range(1, 12)
    ]
    texts = [
        template.format(item)
        for _, item in items
        for template in ("{}", "x {}", "{} x")
    ]
    result = (
        find_contamination(documents(enumerate(texts)), table(items, ITEMS_SCHEMA))
        .orderBy("doc_id")
        .collect()
    )
    expected = [(length, sorted({1, length})) for length, _ in items for _ in range(3)]
    assert [(row.n_hit, row.item_ids) for row in result] == expected


def test_removes_only_contaminated_documents_or_spans(table):
    contaminated_text = f'"Before: {QUESTION.title()}!\nAfter, ho ho. End'
    rows = [
        (1, contaminated_text),
        (None, contaminated_text),
        (None, "clean"),
        (1, "clean"),
        (2, None),
        (2, None),
    ]
    docs = table(
        [(*row, "own", 0) for row in rows],
        "doc_id bigint, text string, spans string, text_hash int",
    )
    benchmark = table(BENCHMARK, ITEMS_SCHEMA)
    after_drop, after_cut = (
        decontaminate(docs, benchmark).collect()
        for decontaminate in (drop_contaminated, cut_contaminated_spans)
    )
    expected = [
        (doc_id, '"Before: After, End' if text == contaminated_text else text, "own", 0)
        for doc_id, text in rows
    ]
    assert sorted(map(tuple, after_drop), key=repr) == sorted(expected[2:], key=repr)
    assert sorted(map(tuple, after_cut), key=repr) == sorted(expected, key=repr)


def test_empty_benchmark_produces_no_hits(table, documents):
    (row,) = find_contamination(
        documents([(1, QUESTION)]), table([], ITEMS_SCHEMA)
    ).collect()
    assert (row.n_words, row.n_hit, row.spans, row.item_ids) == (25, 0, [], [])


def test_plan_uses_broadcast_joins_and_no_python_udfs(table, documents):
    plan = get_physical_plan(
        find_contamination(documents([(1, QUESTION)]), table(BENCHMARK, ITEMS_SCHEMA))
    )
    assert "BroadcastHashJoin" in plan and not re.search(
        "Python|Arrow|Pandas|SortMergeJoin|NestedLoop", plan
    )

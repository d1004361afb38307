"""Test text statistics against a pure Python reference, and learned rules on held-out examples."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from quakelight.llm.decision_lists import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from quakelight.llm.quality import (
    apply_quality_rules,
    learn_quality_rules,
    add_text_statistics,
)
from quakelight.llm.queries import document_quality
from quakelight.llm.tables import read_corpus_table
from tests.llm.corpus import EDGE_CASE_TEXTS, make_random_text, split_words
from tests.support.plans import get_physical_plan

LABELS_SCHEMA = "doc_id bigint, quality int"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_text_statistics_match_reference_on_edge_cases(table):
    texts = [
        *EDGE_CASE_TEXTS,
        *["a b c"] * 2,
        "a a a a",
        "x\nx\nx\r\n \n \n\x1c\n\x1c\n<b>#*$%&|",
        make_random_text(1, 49),
        make_random_text(1, 50),
        f"{make_random_text(1, 25)} {make_random_text(2, 50)} {make_random_text(1, 25)}",
        f"{make_random_text(1, 26)} {make_random_text(2, 50)} {make_random_text(1, 26)}",
        f"{make_random_text(3, 100_000)}\n{make_random_text(3, 40)}",
    ]
    docs_df = table(
        [(None, text, "stale") for text in texts],
        "doc_id int, text string, n_words string",
    )
    actual = add_text_statistics(docs_df).select("text", *COUNT_COLUMNS).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (text, *compute_expected_counts(text)) for text in texts
    )


def test_document_quality_keeps_prose_and_rejects_symbol_heavy_text(
    spark, sample_corpus
):
    texts = dict(
        read_corpus_table(spark, sample_corpus, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = document_quality(spark, sample_corpus).collect()
    assert {row.doc_id: row[1:7] for row in rows} == {
        doc_id: compute_expected_counts(text) for doc_id, text in texts.items()
    }
    assert all(row.kept == (not row.base_failed) for row in rows if not row.n_symbols)
    assert not any(row.kept for row in rows if row.n_symbols > row.n_words)


def test_decision_list_recovers_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = {name: rng.random(6000) for name in ("noise", "a", "b", "c")}
    true_labels = (features["a"] > 0.9) | (
        (features["b"] <= 0.3) & (features["c"] > 0.6)
    )
    noisy_labels = true_labels ^ (rng.random(6000) < 0.05)
    model = learn_decision_list(
        {name: values[:4000] for name, values in features.items()}, noisy_labels[:4000]
    )
    matches = [
        np.all([condition.holds(features) for condition in rule.conditions], axis=0)
        for rule in model.rules
    ]
    assert (np.any(matches, axis=0) == true_labels)[4000:].mean() > 0.99
    assert sorted(
        sorted({condition.feature for condition in rule.conditions})
        for rule in model.rules
    ) == [
        ["a"],
        ["b", "c"],
    ]


def test_random_or_single_class_labels_yield_no_rules():
    rng = np.random.default_rng(1)
    features = {"a": rng.random(3000), "tied": np.ones(3000)}
    for targets in (rng.random(3000) < 0.1, np.zeros(3000, bool), np.ones(3000, bool)):
        assert learn_decision_list(features, targets).rules == ()


def test_first_match_returns_description_of_first_matching_rule(spark):
    rules = DecisionList(
        tuple(
            Rule((Condition("n", above, 2.0 * above + 1),), 1, 1)
            for above in (True, False)
        )
    )
    matches_df = spark.range(5).select(rules.first_match({"n": F.col("id")}))
    assert [rule for (rule,) in matches_df.collect()] == [
        "n <= 1.0",
        "n <= 1.0",
        None,
        None,
        "n > 3.0",
    ]


def test_rules_learned_from_small_dirty_label_set_generalize_to_all_documents(
    table, documents
):
    texts = {
        doc_id: make_random_text(doc_id, 80).replace(
            " ", " " if doc_id % 4 else " 2024 "
        )
        for doc_id in range(200)
    }
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(100)]
    docs_df = documents([*texts.items(), (200, None)])
    rules = learn_quality_rules(
        docs_df,
        table(
            [*labels, (None, 0), (101, None), (1, 0), (999, 0), (200, 1)], LABELS_SCHEMA
        ),
        80,
    )
    accepted_df = apply_quality_rules(docs_df, rules).where("kept")
    assert {row.doc_id for row in accepted_df.collect()} == {
        doc_id for doc_id in texts if doc_id % 4
    }
    assert sum(rule.covered for rule in rules.rules) < 25
    assert (
        get_physical_plan(apply_quality_rules(docs_df, rules).where("kept")).count(
            ") ArrowEvalPython"
        )
        == 1
    )


def test_only_base_rules_apply_without_labels(table, documents):
    docs_df = documents([(1, make_random_text(1, 60)), (2, "too short")])
    result_df = apply_quality_rules(
        docs_df, learn_quality_rules(docs_df, table([], LABELS_SCHEMA))
    )
    assert sorted(result_df.select("doc_id", "kept", "rule").collect()) == [
        (1, True, None),
        (2, False, None),
    ]

"""Quality filtering with two fixed rules and a decision list learned from the text statistics of labelled documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelight.functions.columns import with_columns, aggregate_by
from quakelight.llm.batches import Ragged, is_duplicated, iter_text_slices
from quakelight.llm.decision_lists import DecisionList, learn_decision_list
from quakelight.llm.tables import repartition_if_small, with_struct_fields
from quakelight.llm.words import (
    in_range,
    is_whitespace,
    hash_ngrams,
    ngram_starts,
    hash_words,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"
SENTENCE_TERMINATORS = b".!?"

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_digits",
    "n_capitals",
    "n_sentence_ends",
)

# Features available to the learned rules, as SQL expressions.
FEATURES = {
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "repeated_word_share": "try_divide(n_repeat_words, n_words)",
    "duplicate_line_share": "try_divide(n_dup_lines, n_lines)",
    "mean_word_length": "try_divide(word_chars, n_words)",
    "digit_share": "try_divide(n_digits, word_chars)",
    "capital_share": "try_divide(n_capitals, word_chars)",
    "sentence_ends_per_word": "try_divide(n_sentence_ends, n_words)",
    "words_per_line": "try_divide(n_words, n_lines)",
    "n_words": "n_words",
}


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns of the full ``text``, all 0 for null or empty text, and the ``base_failed`` flag.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Blank lines are ignored, and
    ``n_dup_lines`` counts lines that duplicate an earlier one. ``n_repeat_words`` counts the words covered by any
    repeated trigram. ``base_failed`` is true if there are fewer than 50 words, or more than half of them are repeated.
    """

    @F.arrow_udf(", ".join(f"{name} bigint" for name in STATISTICS))
    def compute_statistics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_statistics_batch(text_slice)
                for _, text_slice in iter_text_slices(texts)
            ]
        )

    return with_columns(
        with_struct_fields(repartition_if_small(docs), compute_statistics("text")),
        base_failed=f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words",
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DecisionList:
    """Learn a decision list that detects documents with ``quality`` 0 among those that pass the fixed rules.

    At most ``max_examples`` labelled documents are sampled by a hash of the id. Labels with a null id or quality are
    ignored, and the highest label is used if a document has several. No rules are learned unless both classes occur.
    """
    targets = aggregate_by(
        labels.select("doc_id", "quality").dropna(),
        ["doc_id"],
        poor="max(CAST(quality AS INT)) = 0",
    )
    sampled = targets.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    stats = add_text_statistics(
        docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    )
    features = [column.alias(name) for name, column in _feature_columns().items()]
    examples = stats.where("NOT base_failed").select(
        F.xxhash64("doc_id").alias("lot"), "poor", *features
    )
    table = examples.orderBy(*examples.columns).limit(max_examples).toArrow()
    return learn_decision_list(
        {name: table[name].to_numpy() for name in FEATURES}, table["poor"].to_numpy()
    )


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the :func:`add_text_statistics` columns, the first matching learned ``rule``, and the ``kept`` flag.

    A document is kept if it passes the fixed rules and matches no learned rule, so null or empty text is never kept.
    """
    evaluated = add_text_statistics(docs).withColumn(
        "rule", rules.first_match(_feature_columns())
    )
    return with_columns(evaluated, kept="NOT base_failed AND rule IS NULL")


def _feature_columns() -> dict[str, Column]:
    return {
        name: F.expr(f"coalesce(CAST({expr} AS DOUBLE), 0)")
        for name, expr in FEATURES.items()
    }


def _compute_statistics_batch(texts: Ragged) -> pa.StructArray:
    data, words = texts.values, hash_words(texts)
    lines_by_doc = [
        [line for line in row.tobytes().split(b"\n") if line.strip()]
        for row in texts.rows()
    ]

    def count_any(characters: bytes) -> np.ndarray:
        return texts.count_where(
            np.logical_or.reduce([data == character for character in characters])
        )

    counts = {
        "n_words": words.lengths,
        "word_chars": texts.count_where(~is_whitespace(data) & (data & 0xC0 != 0x80)),
        "n_symbols": count_any(SYMBOLS),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_doc],
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": [len(lines) for lines in lines_by_doc],
        "n_digits": texts.count_where(in_range(data, "0", "9")),
        "n_capitals": texts.count_where(in_range(data, "A", "Z")),
        "n_sentence_ends": count_any(SENTENCE_TERMINATORS),
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in STATISTICS], STATISTICS
    )


def _count_repeated_words(words: Ragged) -> np.ndarray:
    starts = ngram_starts(words, REPEAT_WINDOW)
    keys = hash_ngrams(words, starts.values, REPEAT_WINDOW) + starts.owners().view(
        np.uint64
    )
    is_repeated = np.zeros(len(words.values), bool)
    is_repeated[starts.values[is_duplicated(keys), None] + np.arange(REPEAT_WINDOW)] = (
        True
    )
    return words.count_where(is_repeated)

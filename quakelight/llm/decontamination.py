"""Finding and removing benchmark passages in training documents, with built-in functions only.

The hashes of the benchmark's normalised word windows are sent to every executor. Each window of each document is
looked up there as it is scanned, and only those that hit are spelled out and verified word for word.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelight.functions.columns import (
    with_columns,
    with_columns_once,
    quoted,
    aggregate_by,
    text_literal,
)
from quakelight.llm.tables import let_bind, checkpoint, repartition_if_small

NGRAM_WORDS = 10

# The hash set and the spelled-out windows are each broadcast up to this size, and joined by a shuffle beyond it.
BROADCAST_BYTES = 256 * 2**20
_BYTES_PER_ENTRY = 48

# Words are separated by every ASCII character that is neither a letter nor a digit.
_SEPARATOR_CHARS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_CHAR = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]"
_WORDS_EXPR = (
    f"regexp_extract_all(translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}'), "
    f"{text_literal(_WORD_CHAR + '+')}, 0)"
)
_DOCUMENT_KEY = ["doc_id", "text_hash"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = NGRAM_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Report which words of each document repeat a window of a ``benchmark`` item (``item_id``, ``text``).

    A window is ``window_words`` successive words, or the whole of a shorter item; A to Z count as lower case. Returns
    ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words inside any occurrence), ``spans`` (the runs of those words,
    as ``start`` and exclusive ``end``, counted from 0) and the sorted ``item_ids``.

    There is one row per distinct id and text, null ids included. A null text has no words, and an item without words
    no windows. An item without an id still hits, but is not listed.
    """
    windows = checkpoint(_benchmark_ngrams(benchmark, window_words))
    lengths, entries, content_bytes = windows.selectExpr(
        "collect_set(length)",
        "count(*)",
        "coalesce(sum(octet_length(phrase) + octet_length(to_json(item_ids))), 0)",
    ).first()
    hashes = windows.selectExpr("hash", "true AS suspect").distinct()
    phrases = windows.select("phrase", "item_ids")
    if entries * _BYTES_PER_ENTRY <= broadcast_bytes:
        hashes = F.broadcast(hashes)
    if entries * _BYTES_PER_ENTRY + content_bytes <= broadcast_bytes:
        phrases = F.broadcast(phrases)

    texts = with_columns_once(
        repartition_if_small(docs.select("doc_id", "text")),
        words=_WORDS_EXPR,
        text_hash="xxhash64(text)",
    )
    scanned = _explode_ngrams(texts, sorted(lengths) or [window_words])
    looked_up = with_columns(scanned, hash="xxhash64(window)").join(
        hashes, "hash", "left"
    )

    # The first window goes on even if it is clean, so that one scan also reports the clean documents.
    suspects = looked_up.where("suspect OR start = 0").selectExpr(
        *_DOCUMENT_KEY,
        "n_words",
        "start",
        "start + size(window) AS end",
        "array_join(window, ' ') AS phrase",
    )
    found = aggregate_by(
        suspects.join(phrases, "phrase", "left"),
        [*_DOCUMENT_KEY, "n_words"],
        hit="sort_array(array_distinct(flatten(collect_set(IF(item_ids IS NULL, NULL, sequence(start, end - 1))))))",
        item_ids="sort_array(array_distinct(flatten(collect_set(item_ids))))",
    )
    starts = "filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1)"
    lasts = "filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1)"
    return found.selectExpr(
        *_DOCUMENT_KEY,
        "CAST(n_words AS BIGINT) AS n_words",
        "CAST(size(hit) AS BIGINT) AS n_hit",
        f"zip_with({starts}, {lasts}, (first, last) -> struct(first AS start, last + 1 AS end)) AS spans",
        "item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = NGRAM_WORDS
) -> DataFrame:
    """The rows in which :func:`find_contamination` finds nothing, as they are, nulls and repeats included."""
    found, same_document = _find_contaminated_docs(docs, benchmark, window_words)
    return docs.join(found, same_document, "left_anti")


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = NGRAM_WORDS
) -> DataFrame:
    """All rows, with each hit word and the separators after it taken out of ``text``. Nothing else changes."""
    found, same_document = _find_contaminated_docs(docs, benchmark, window_words)
    cut = F.when(found["spans"].isNull(), docs["text"]).otherwise(
        _remove_spans(docs["text"], found["spans"])
    )
    columns = [
        cut.alias(name) if name == "text" else docs[quoted(name)]
        for name in docs.columns
    ]
    return docs.join(found, same_document, "left").select(*columns)


def _benchmark_ngrams(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Each distinct window: its ``phrase``, ``length`` and ``hash``, and the ``item_ids`` that have it."""
    items = with_columns_once(
        benchmark.select("item_id", "text"), words=_WORDS_EXPR
    ).where("size(words) > 0")
    starts = items.selectExpr(
        "*",
        f"explode(sequence(1, greatest(size(words) - {window_words} + 1, 1))) AS start",
    )
    windows = with_columns(
        starts, window=f"slice(words, start, {window_words})"
    ).selectExpr(
        "item_id",
        "array_join(window, ' ') AS phrase",
        "size(window) AS length",
        "xxhash64(window) AS hash",
    )
    return aggregate_by(
        windows,
        ["phrase", "length", "hash"],
        item_ids="sort_array(collect_set(item_id))",
    )


def _explode_ngrams(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """Each ``window`` of ``words`` of each length with its ``start``, and at least one per text."""
    sized = texts.selectExpr(
        *_DOCUMENT_KEY,
        "words",
        f"explode(array({', '.join(map(str, lengths))})) AS length",
    )
    started = sized.selectExpr(
        "*", "explode(sequence(0, greatest(size(words) - length, 0))) AS start"
    )
    return with_columns(
        started, n_words="size(words)", window="slice(words, start + 1, length)"
    ).drop("words", "length")


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, Column]:
    """The contaminated documents, and the condition that joins them to their rows."""
    found = checkpoint(
        find_contamination(docs, benchmark, window_words)
        .where("n_hit > 0")
        .select(*_DOCUMENT_KEY, "spans")
    )
    return found, docs["doc_id"].eqNullSafe(found["doc_id"]) & (
        F.xxhash64(docs["text"]) == found["text_hash"]
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Join what lies before the first word, and the stretches of words around the spans."""

    def clean_stretches(words: Column) -> Column:
        firsts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(words))
        return F.flatten(
            F.zip_with(
                firsts, ends, lambda first, end: F.slice(words, first + 1, end - first)
            )
        )

    words = F.regexp_extract_all(text, F.lit(f"{_WORD_CHAR}+[{_SEPARATOR_CHARS}]*"), 0)
    return F.concat(
        F.regexp_extract(text, f"^[{_SEPARATOR_CHARS}]*", 0),
        F.array_join(let_bind(words, clean_stretches), ""),
    )

"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of the hashed character n-grams of its words. Each
language's vectors are clustered with spherical k-means, so a language with several scripts or registers gets a
centroid for each. A text is assigned the language of the centroid with the highest cosine similarity, and is rejected
if that similarity is too low.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quakelight.errors import InputError
from quakelight.functions.columns import with_columns, aggregate_by
from quakelight.llm.batches import Ragged, iter_text_slices
from quakelight.llm.tables import repartition_if_small, with_struct_fields

UNDETERMINED = "und"
HAS_LETTER = r"text RLIKE '\\p{L}'"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 16
NUM_FEATURES = 2**FEATURE_BITS
KMEANS_ITERATIONS = 8

# Caps the broadcast model at 128 MiB (4 bytes per feature per centroid).
MAX_CENTROIDS = 512

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LENGTH_BUCKETS = np.arange(FEATURE_BITS + 1)


class SparseVectors(NamedTuple):
    """Sparse row vectors, stored as each text's feature indices (``features``) and their ``weights``."""

    features: Ragged
    weights: np.ndarray

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return the cosine similarity matrix, with one row per text and one column per centroid."""
        non_empty = self.features.lengths > 0
        starts = self.features.bounds[:-1][non_empty]
        cosines = np.zeros((len(non_empty), len(centroids)))
        for index, centroid in enumerate(centroids):
            cosines[non_empty, index] = np.add.reduceat(
                centroid.take(self.features.values) * self.weights, starts
            )
        return cosines

    def bands(self) -> np.ndarray:
        """Return each text's length bucket: the floor of log2 of its distinct n-gram count."""
        return np.log2(np.maximum(self.features.lengths, 1)).astype(int)


@dataclass(frozen=True)
class LanguageModel:
    """Fitted model. ``languages``, ``centroids`` and ``usual_cosines`` (by length bucket) have one entry per centroid."""

    idf: np.ndarray
    languages: tuple[str, ...]
    centroids: np.ndarray
    usual_cosines: np.ndarray


def fit_language_model(
    docs: DataFrame, centroids_per_language: int = 4, texts_per_language: int = 1000
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows with a null language or no letters.

    Document frequencies are computed over all remaining rows. Centroids are fitted on at most ``texts_per_language``
    distinct, untruncated texts per language, sampled by hash. Empty input produces a model with no languages.
    """
    labelled = docs.select("text", "lang").where(f"lang IS NOT NULL AND {HAS_LETTER}")
    max_languages = MAX_CENTROIDS // centroids_per_language
    counts = aggregate_by(
        labelled, ["lang"], rows="count(*)", texts="approx_count_distinct(text)"
    )
    language_stats = counts.orderBy("lang").limit(max_languages + 1).collect()
    if len(language_stats) > max_languages:
        raise InputError(
            f"lang has over {max_languages} values; fit fewer centroids per language"
        )
    if not language_stats:
        return LanguageModel(
            np.ones(NUM_FEATURES, np.float32),
            (),
            np.empty((0, NUM_FEATURES)),
            np.empty((0, 0)),
        )
    idf = _inverse_document_frequencies(
        labelled, sum(stats.rows for stats in language_stats)
    )

    def fit_centroids(sample: pa.Table) -> pa.Table:
        return _cluster_language(sample.sort_by("place"), idf, centroids_per_language)

    schema = "lang string, members bigint, centroid array<float>, usual_cosines array<double>"
    clusters = (
        _sample_per_language(labelled, language_stats, texts_per_language)
        .groupBy("lang")
        .applyInArrow(fit_centroids, schema)
        .toArrow()
    )
    return _drop_mislabelled_centroids(
        clusters.sort_by([("lang", "ascending"), ("members", "descending")]), idf
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_ratio: float = 0.4
) -> DataFrame:
    """Add ``lang_pred``, its cosine similarity ``score`` and a ``rejected`` flag, based only on the full ``text``.

    Short texts score low against every centroid, so a text is rejected when its score is below ``min_score_ratio``
    times the median for that language's training texts of similar length. Rejected texts still report the nearest
    language. Ties go to the language that sorts first. If the text is null or has no letters, or the model has no
    languages, the row is labelled ``und`` with score 0 and rejected.
    """
    # Broadcast only the model's fields so executors do not need to import the class.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def identify(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(**broadcast_model.value)
        return pa.concat_arrays(
            [
                _identify_batch(chunk, local_model, min_score_ratio)
                for _, chunk in iter_text_slices(texts)
            ]
        )

    return with_struct_fields(repartition_if_small(docs), identify("text"))


def _identify_batch(
    texts: Ragged, model: LanguageModel, min_score_ratio: float
) -> pa.StructArray:
    vectors = _tfidf_vectors(texts, model.idf)
    num_rows = len(texts.lengths)
    label_indices = np.full(num_rows, len(model.languages))
    score = np.zeros(num_rows)
    rejected = np.ones(num_rows, bool)
    if model.languages:
        cosines = vectors.cosines(model.centroids)
        has_letter = vectors.features.lengths > 0
        nearest = cosines.argmax(axis=1)
        score = cosines.max(axis=1).clip(0, 1)
        label_indices[has_letter] = nearest[has_letter]
        rejected = ~has_letter | (
            score < min_score_ratio * model.usual_cosines[nearest, vectors.bands()]
        )
    languages = pa.array([*model.languages, UNDETERMINED]).take(label_indices)
    return pa.StructArray.from_arrays(
        [languages, score, rejected], ["lang_pred", "score", "rejected"]
    )


def _normalize_code_points(texts: Ragged) -> Ragged:
    """Return each text's lowercased code points, padded with 0 at both ends and with non-letters mapped to 0."""
    strings = [f" {row.tobytes().decode(errors='replace')} " for row in texts.rows()]
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    lookup_table = np.zeros(distinct_code_points[-1] + 1, np.uint32)
    lookup_table[distinct_code_points] = [
        ord(char.lower()[0]) if char.isalpha() else 0
        for char in map(chr, distinct_code_points.tolist())
    ]
    return Ragged.of_lengths(
        lookup_table.take(code_points), [len(string) for string in strings]
    )


def _count_ngrams(texts: Ragged) -> SparseVectors:
    """Count the hashed n-gram features of each text. An n-gram may start or end at a word boundary, but not cross one."""
    normalized = _normalize_code_points(texts)
    code_points = normalized.values
    is_letter = normalized.values != 0
    row_keys = np.arange(len(normalized.bounds), dtype=np.uint32) << FEATURE_BITS
    char_row_keys = np.repeat(row_keys[:-1], normalized.lengths)
    keys = []
    hashes = np.ones(len(code_points) + 1, np.uint32)
    within_word = np.ones(len(code_points) - 1, bool)
    for size in range(1, MAX_NGRAM_LENGTH + 1):
        hashes = (hashes[:-1] + code_points[size - 1 :]) * _HASH_MULTIPLIER
        if size > 2:
            within_word = within_word[:-1] & is_letter[size - 2 : -1]
        is_valid = (
            is_letter
            if size == 1
            else is_letter[:-1] | is_letter[1:] if size == 2 else within_word
        )
        keys.append(
            (char_row_keys[: len(hashes)] | hashes >> (32 - FEATURE_BITS)).compress(
                is_valid
            )
        )
    distinct_keys, counts = np.unique_counts(np.concatenate(keys))
    return SparseVectors(
        Ragged(
            (distinct_keys & (NUM_FEATURES - 1)).astype(np.intp),
            np.searchsorted(distinct_keys, row_keys),
        ),
        counts,
    )


def _tfidf_vectors(texts: Ragged, idf: np.ndarray) -> SparseVectors:
    features, counts = _count_ngrams(texts)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(features.values)
    norms = np.sqrt(
        np.bincount(features.owners(), weights**2, len(features.lengths))
    ).astype(np.float32)
    return SparseVectors(features, weights / np.repeat(norms, features.lengths))


def _inverse_document_frequencies(labelled: DataFrame, num_docs: int) -> np.ndarray:
    partial_counts = repartition_if_small(labelled.select("text")).mapInArrow(
        _count_document_frequencies, "feature bigint, n bigint"
    )
    total_counts = aggregate_by(partial_counts, ["feature"], n="sum(n)").toArrow()
    frequencies = np.zeros(NUM_FEATURES)
    frequencies[total_counts["feature"].to_numpy()] = total_counts["n"].to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + frequencies))).astype(np.float32)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(NUM_FEATURES, np.int64)
    for batch in batches:
        for _, texts in iter_text_slices(batch["text"]):
            counts += np.bincount(
                _count_ngrams(texts).features.values, minlength=NUM_FEATURES
            )
    yield pa.record_batch({"feature": np.flatnonzero(counts), "n": counts[counts > 0]})


def _sample_per_language(
    labelled: DataFrame, language_stats: list[Row], limit: int
) -> DataFrame:
    """Sample up to ``limit`` distinct texts per language, prefiltering by hash to shuffle only about twice that many."""
    sample_fractions = F.create_map(
        *(
            F.lit(value)
            for stats in language_stats
            for value in (stats.lang, (2 * limit + 50) / stats.texts)
        )
    )
    sampled = labelled.where(
        F.pmod(F.xxhash64("text"), F.lit(2**53)) / 2**53
        < sample_fractions[F.col("lang")]
    ).distinct()
    ranked = with_columns(
        sampled,
        place="row_number() OVER (PARTITION BY lang ORDER BY xxhash64(text), text)",
    )
    return ranked.where(f"place <= {limit}")


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-30)
    ).astype(np.float32)


def _cluster_language(sample: pa.Table, idf: np.ndarray, num_clusters: int) -> pa.Table:
    """Run spherical k-means, initialised from the first texts in the sample. Empty clusters are dropped."""
    chunks = [
        _tfidf_vectors(texts, idf) for _, texts in iter_text_slices(sample["text"])
    ]
    features = Ragged.of_lengths(
        np.concatenate([chunk.features.values for chunk in chunks]),
        np.concatenate([chunk.features.lengths for chunk in chunks]),
    )
    vectors = SparseVectors(
        features, np.concatenate([chunk.weights for chunk in chunks])
    )
    row_indices = features.owners()

    def compute_centroids(assignments: np.ndarray) -> np.ndarray:
        flat_indices = assignments[row_indices] * NUM_FEATURES + features.values
        return _l2_normalize(
            np.bincount(
                flat_indices, vectors.weights, (assignments.max() + 1) * NUM_FEATURES
            ).reshape(-1, NUM_FEATURES)
        )

    centroids = compute_centroids(np.minimum(np.arange(sample.num_rows), num_clusters))[
        :num_clusters
    ]
    for _ in range(KMEANS_ITERATIONS):
        assignments = np.unique_inverse(
            vectors.cosines(centroids).argmax(axis=1)
        ).inverse_indices
        centroids = compute_centroids(assignments)
    median_cosines = _median_cosines_by_length(
        vectors.bands(), vectors.cosines(centroids).max(axis=1)
    )
    return pa.table(
        {
            "lang": sample["lang"][: len(centroids)],
            "members": np.bincount(assignments),
            "centroid": list(centroids),
            "usual_cosines": [median_cosines] * len(centroids),
        }
    )


def _median_cosines_by_length(
    length_buckets: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    """Return the median cosine per length bucket, scaled by sqrt(length) below the smallest observed bucket."""
    observed_buckets = np.unique(length_buckets)
    medians = np.interp(
        _LENGTH_BUCKETS,
        observed_buckets,
        [np.median(cosines[length_buckets == bucket]) for bucket in observed_buckets],
    )
    medians *= np.sqrt(2.0 ** np.minimum(_LENGTH_BUCKETS - observed_buckets[0], 0))
    return np.minimum.accumulate(medians[::-1])[::-1].copy()


def _drop_mislabelled_centroids(clusters: pa.Table, idf: np.ndarray) -> LanguageModel:
    """Drop centroids closer to another language: they come from mislabelled texts and would misclassify that language."""
    languages, first_indices, language_indices = np.unique(
        clusters["lang"].to_pylist(), return_index=True, return_inverse=True
    )
    centroids, median_cosines = (
        np.stack(clusters[name].to_numpy()) for name in ("centroid", "usual_cosines")
    )
    cluster_weights = (
        language_indices == np.arange(len(languages))[:, None]
    ) * clusters["members"].to_numpy()
    keep_mask = (
        centroids @ _l2_normalize(cluster_weights.astype(np.float32) @ centroids).T
    ).argmax(axis=1) == language_indices
    keep_mask[first_indices] = True
    return LanguageModel(
        idf,
        tuple(languages[language_indices[keep_mask]].tolist()),
        centroids[keep_mask],
        median_cosines[keep_mask],
    )

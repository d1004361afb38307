"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last preserves its input columns, including any extra ones, and every
stage returns an empty DataFrame for empty input.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quakelight.functions.columns import quoted
from quakelight.llm.decontamination import drop_contaminated
from quakelight.llm.jaccard import drop_near_duplicates
from quakelight.llm.language import HAS_LETTER, fit_language_model, identify_languages
from quakelight.llm.quality import apply_quality_rules, learn_quality_rules
from quakelight.llm.queries import pack_for_training
from quakelight.llm.tables import checkpoint, read_corpus_table


def _filter_by_text_predicate(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: str
) -> DataFrame:
    """Annotate the text and filter on ``condition``. Other columns are nested in a struct to avoid name collisions."""
    annotated = annotate(docs.selectExpr("text", "struct(* EXCEPT (text)) AS others"))
    return (
        annotated.where(condition)
        .select("text", "others.*")
        .select(*map(quoted, docs.columns))
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a fixed or learned quality rule, including null and empty texts. Does not deduplicate."""
    rules = learn_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    return _filter_by_text_predicate(
        docs, lambda texts: apply_quality_rules(texts, rules), "kept"
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that contain no letters or are not close to any language labelled in the documents.

    Rows without a ``lang`` are classified like any other, and duplicate rows get the same result. If no text is
    labelled, there are no languages to compare against, so only texts without letters are dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(HAS_LETTER)
    return _filter_by_text_predicate(
        docs, lambda texts: identify_languages(texts, model), "NOT rejected"
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, with the smallest id. Drops null ids; keeps all texts with no words."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share an n-gram with the benchmark. Does not filter on null texts, null ids or duplicates."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows regardless of id and return the chunks with their tokens. A null text yields only the separator."""
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs

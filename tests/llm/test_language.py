"""Tests for language identification, using held-out accuracy and synthetic languages with different alphabets."""

import pytest

from quakelight.errors import InputError
from quakelight.llm.language import fit_language_model, identify_languages
from quakelight.llm.queries import IS_HELD_OUT, document_languages
from quakelight.llm.tables import read_corpus_table
from tests.llm.corpus import make_random_text
from tests.support.rows import collect_columns, to_pandas

# The language "two" is written in two scripts.
LANGUAGE_BY_ALPHABET = {
    "aeioulmn": "soft",
    "aeikptrs": "hard",
    "абвгдежз": "two",
    "αβγδεζηθ": "two",
}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(table):
    rows = [
        (make_random_text(seed, 5 + 4 * seed, alphabet), lang)
        for alphabet, lang in LANGUAGE_BY_ALPHABET.items()
        for seed in range(40)
    ]
    mislabelled = [
        (make_random_text(seed, 900, "aeioulmn"), "hard") for seed in range(100, 108)
    ]
    unusable = [
        (None, "silent"),
        ("", "silent"),
        ("123 ...", "silent"),
        (make_random_text(0, 50, "xyzqw"), None),
    ]
    return fit_language_model(
        table([*rows, *rows[:5], *mislabelled, *unusable], LABELLED_SCHEMA)
    )


def test_predicts_language_of_held_out_documents(spark, sample_corpus):
    predictions = to_pandas(document_languages(spark, sample_corpus))
    joined = predictions.merge(
        to_pandas(read_corpus_table(spark, sample_corpus, "documents")), validate="1:1"
    )
    assert len(joined) == len(predictions) and 0.1 < joined.held_out.mean() < 0.3
    assert (joined.lang == joined.lang_pred)[joined.held_out].mean() >= 0.95
    assert (
        joined.score.between(0, 1).all()
        and not joined.rejected[joined.n_chars > 300].any()
    )


def test_held_out_labels_and_partitioning_have_no_effect(
    spark, sample_corpus, tmp_path
):
    docs = read_corpus_table(spark, sample_corpus, "documents")
    mislabelled = docs.selectExpr(
        "doc_id", "text", f"IF({IS_HELD_OUT}, 'wrong', lang) AS lang"
    )
    mislabelled.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    expected, actual = (
        collect_columns(document_languages(spark, folder), "doc_id")
        for folder in (sample_corpus, tmp_path)
    )
    assert expected == actual


def test_fits_centroid_per_script_and_ignores_mislabelled_texts(documents, model):
    cases = [
        (make_random_text(999, length, alphabet), lang)
        for alphabet, lang in LANGUAGE_BY_ALPHABET.items()
        for length in (4, 300, 50_000)
    ]
    predictions = to_pandas(
        identify_languages(documents(enumerate(text for text, _ in cases)), model)
    ).sort_values("doc_id")
    assert predictions.lang_pred.tolist() == [lang for _, lang in cases]
    # A single centroid halfway between two scripts would be at least 45 degrees from each.
    assert (
        not predictions.rejected.any()
        and (predictions.score[predictions.doc_id % 3 > 0] > 0.5**0.5).all()
    )
    assert set(model.languages) == set(LANGUAGE_BY_ALPHABET.values())


def test_prediction_uses_the_full_text(documents, model):
    text = f"{make_random_text(1, 3, 'aeikptrs') * 500} {make_random_text(2, 20_000, 'aeioulmn')}"
    assert identify_languages(documents([(1, text)]), model).first().lang_pred == "soft"


def test_flags_unknown_and_non_alphabetic_texts_without_dropping_rows(table, model):
    texts = [None, "", "12 + 3 = 15 😀", make_random_text(1, 200, "xyzqwa"), "漢字かな"]
    docs = table(
        [(None, text, "stale", 7) for text in texts] * 2,
        "doc_id int, text string, Score string, `a.b` int",
    )
    predictions = identify_languages(docs, model)
    assert predictions.columns == [
        "doc_id",
        "text",
        "a.b",
        "lang_pred",
        "score",
        "rejected",
    ]
    rows = predictions.collect()
    assert len(rows) == 10 and all(row.rejected for row in rows)
    assert {
        row.text for row in rows if (row.lang_pred, row.score) == ("und", 0)
    } == set(texts[:3])


def test_breaks_ties_alphabetically(table, documents):
    model = fit_language_model(
        table([("same words", "b"), ("same words", "a")], LABELLED_SCHEMA)
    )
    assert identify_languages(documents([(1, "same words")]), model).first()[2:] == (
        "a",
        pytest.approx(1),
        False,
    )


def test_fits_language_with_only_duplicate_texts(spark):
    duplicates = spark.range(5000).selectExpr("'the same words' AS text", "'a' AS lang")
    assert fit_language_model(duplicates, texts_per_language=1).languages == ("a",)


def test_empty_model_predicts_undetermined(table, documents):
    predictions = identify_languages(
        documents([(1, "words")]), fit_language_model(table([], LABELLED_SCHEMA))
    )
    assert predictions.first()[2:] == ("und", 0, True)


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(InputError, match="over 128 values"):
        fit_language_model(
            spark.range(129).selectExpr("'word' AS text", "string(id) AS lang")
        )

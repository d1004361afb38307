"""End-to-end tests that each pipeline stage removes exactly the documents it is expected to reject."""

import pytest

import corpus_pipeline
from quakelight.llm.tables import checkpoint
from tests.llm.corpus import replace_random_words, make_random_text

CORPUS_SCHEMA = (
    "doc_id bigint, kept string, text string, lang string, score int, others int"
)
QUESTION = make_random_text(1000, 20)
CLEAN_DOCS = {
    doc_id: make_random_text(doc_id, 60 + 7 * doc_id) for doc_id in range(40)
} | {40: make_random_text(40, 30_000)}
REJECTED_DOCS_BY_STAGE = {
    "quality_rules": {100: None, 101: "", 102: "too short", 103: "again and " * 90}
    | {
        doc_id: make_random_text(doc_id, 90).replace(" ", "### ")
        for doc_id in range(110, 130)
    },
    "language_id": {
        200: make_random_text(200, 90, "абвгдежз"),
        201: make_random_text(201, 90, "0123456789"),
    },
    "jaccard_join": {
        300: CLEAN_DOCS[5],
        301: replace_random_words(CLEAN_DOCS[30], 0, 2),
        None: CLEAN_DOCS[6],
    },
    "decontamination": {
        400: f"{make_random_text(400, 70)} {QUESTION.upper()} {make_random_text(401, 70)}"
    },
}


@pytest.fixture(scope="module")
def data_dir(table, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    texts = [
        *CLEAN_DOCS.items(),
        (7, CLEAN_DOCS[7]),
        *(
            row
            for rejected_docs in REJECTED_DOCS_BY_STAGE.values()
            for row in rejected_docs.items()
        ),
    ]
    rows = [
        (doc_id, "own", text, None if doc_id in (3, 200) else "xx", -1, 0)
        for doc_id, text in texts
    ]
    labels = [(doc_id, int(doc_id < 100)) for doc_id in (*range(30), *range(110, 125))]
    tables = {
        "documents": table(rows, CORPUS_SCHEMA),
        "labels": table(labels, "doc_id bigint, quality int"),
        "benchmark": table([(1, QUESTION)], "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_each_stage_removes_expected_documents_and_the_rest_are_packed(
    spark, data_dir, token_ids, monkeypatch
):
    stage_outputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "checkpoint",
        lambda docs: stage_outputs.append(checkpoint(docs)) or stage_outputs[-1],
    )

    segments = corpus_pipeline.run(spark, data_dir)

    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (name, _), output_df in zip(corpus_pipeline.STAGES, stage_outputs[:-1]):
        assert output_df.dtypes == input_df.dtypes
        assert set(output_df.collect()) == {
            row
            for row in input_df.collect()
            if row.doc_id not in REJECTED_DOCS_BY_STAGE[name]
        }
        input_df = output_df
    token_counts = dict(segments.groupBy("doc_id").sum("length").collect())
    assert token_counts == {
        doc_id: len(token_ids(text)) + 1 for doc_id, text in CLEAN_DOCS.items()
    }


def test_language_filter_without_labels_drops_only_non_alphabetic_texts(
    spark, table, data_dir
):
    rows = [
        (doc_id, "own", text, None, -1, 0)
        for doc_id, text in enumerate([CLEAN_DOCS[1], "漢字", "12 34", "", None])
    ]
    filtered = corpus_pipeline.keep_known_languages(
        spark, table(rows, CORPUS_SCHEMA), data_dir
    )
    assert sorted(map(tuple, filtered.collect())) == rows[:2]


def test_every_stage_handles_empty_input(spark, table, data_dir):
    docs = table([], CORPUS_SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = checkpoint(stage(spark, docs, data_dir))
    assert docs.collect() == []

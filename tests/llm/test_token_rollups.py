"""Test that totals maintained from signed deltas match a full recompute, even when batches are redelivered."""

from collections import defaultdict
from unittest.mock import patch

import numpy as np
import pytest

from quakelight.errors import InputError
from quakelight.llm.token_rollups import (
    TokenRollup,
    count_tokens,
    to_delete_deltas,
    to_insert_deltas,
    revised,
)
from quakelight.llm.tokens import TokenizerFile, load_tokenizer
from quakelight.sources.store import Store
from tests.llm.corpus import EDGE_CASE_TEXTS, make_random_text

DOCUMENTS_SCHEMA = "text string, source string, lang string"
COUNTS_SCHEMA = (
    "source string, lang string, tokenizer string, n_bytes bigint, n_tokens bigint"
)


def test_counts_tokens_per_row_and_tokenizer_version(
    spark, table, tokenizer, token_ids
):
    texts = [*EDGE_CASE_TEXTS, "one", make_random_text(1, 50_000)]
    other_tokenizer = load_tokenizer(spark, "byte_bpe_50k")
    docs_df = table(
        [(*row, "stale") for row in enumerate(texts)],
        "n int, text string, n_tokens string",
    )
    counts_df = count_tokens(docs_df, [tokenizer, other_tokenizer])
    assert counts_df.columns == ["n", "n_bytes", "tokenizer", "n_tokens"]
    actual = {
        (row.n, row.tokenizer): (row.n_bytes, row.n_tokens)
        for row in counts_df.collect()
    }
    assert len(actual) == 2 * len(texts) and actual[2, other_tokenizer.version][1] > 0
    for index, text in enumerate(texts):
        assert actual[index, tokenizer.version] == (
            len((text or "").encode()),
            len(token_ids(text)),
        )
    assert (
        TokenizerFile(tokenizer.name, tokenizer.definition + " ").version
        != tokenizer.version
    )


def test_totals_match_full_recompute_after_inserts_deletes_and_updates(
    spark, table, tokenizer, token_ids, tmp_path
):
    def make_counts(rows):
        return count_tokens(table(rows, DOCUMENTS_SCHEMA), [tokenizer])

    unchanged = [
        (make_random_text(seed, seed), "web", ("en", "de", None)[seed % 3])
        for seed in range(20)
    ]
    unchanged += [(None, None, None)] * 2
    deleted = [("removed", "mail", "en")]
    before = [("draft", "web", "en")]
    after = [(make_random_text(0, 99), "books", "fr")]
    rollup = TokenRollup(spark, str(tmp_path))
    assert rollup.totals().collect() == []
    batches = {
        1: to_insert_deltas(make_counts(unchanged + deleted + before)),
        3: to_delete_deltas(make_counts(deleted)),
        "none": to_insert_deltas(make_counts([])),
    }
    batches[2] = revised(make_counts(before), make_counts(after))
    assert [
        rollup.apply(batch_id, deltas_df)
        for batch_id, deltas_df in [*batches.items()] * 2
    ] == [True] * 4 + [False] * 4

    expected = defaultdict(int)
    for text, *group in unchanged + after:
        expected[*group, tokenizer.version] += np.array(
            [1, len(text or ""), len(token_ids(text))]
        )
    assert set(map(tuple, rollup.totals().collect())) == {
        (*group, *sums) for group, sums in expected.items()
    }
    assert rollup.changes().groupBy().sum().first() == tuple(sum(expected.values()))


def test_failed_or_rejected_batch_leaves_totals_unchanged_and_can_be_retried(
    spark, table, tmp_path
):
    rollup = TokenRollup(spark, str(tmp_path))
    counts_df = table([("web", "en", "v1", 10, 4)], COUNTS_SCHEMA)
    with pytest.raises(InputError, match="never inserted"):
        rollup.apply("first", to_delete_deltas(counts_df))
    with (
        patch.object(Store, "commit", side_effect=OSError("stopped")),
        pytest.raises(OSError, match="stopped"),
    ):
        rollup.apply("first", to_insert_deltas(counts_df))
    assert rollup.totals().collect() == []
    assert rollup.apply("first", to_insert_deltas(counts_df))
    assert rollup.totals().collect() == [("web", "en", "v1", 1, 10, 4)]

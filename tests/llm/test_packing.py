"""Round-trip tests for tiered sequence packing and token matrix packing."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quakelight.errors import ConflictError
from quakelight.llm.pools import Segment
from quakelight.llm.queries import packed_pieces
from quakelight.llm.tables import read_corpus_table
from quakelight.llm.tiered_packing import (
    attention_cost,
    balance_steps,
    fill_tiers,
    pack_in_tiers,
)
from quakelight.llm.token_matrices import (
    best_fit_decreasing,
    load_token_matrix,
    write_token_matrices,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_random_text
from tests.support.rows import to_pandas

SEPARATOR = 1
TEXTS = dict(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            make_random_text(0, 20_000),
            *(make_random_text(seed, seed % 45) for seed in range(1, 300)),
        ]
    )
)
TEXTS[None] = make_random_text(7, 30)


@pytest.fixture(scope="module")
def docs(table):
    return table(
        [(*row, "own", -1) for row in TEXTS.items()],
        "doc_id bigint, text string, lot string, start int",
    )


def make_pieces(lengths) -> list[Segment]:
    return [Segment(doc_index, 0, length) for doc_index, length in enumerate(lengths)]


def reassemble_documents(segments) -> dict:
    """Rebuild each document's token IDs from (doc_id, start, ids) segments, asserting there are no gaps or overlaps."""
    ids_by_doc = defaultdict(list)
    for doc_id, start, ids in sorted(segments, key=lambda segment: segment[1]):
        assert start == len(ids_by_doc[doc_id]) and len(ids)
        ids_by_doc[doc_id] += ids.tolist()
    return ids_by_doc


def test_tiered_packing_fills_sequences_with_each_token_exactly_once(
    docs, tokenizer, token_ids
):
    def pack(df):
        packed = pack_in_tiers(
            df, tokenizer, SEPARATOR, tiers=(32, 64, 128), devices=2, pool_tokens=8000
        )
        return packed.orderBy("sequence_id", "offset").collect()

    rows = pack(docs)
    expected = {doc_id: [*token_ids(text), SEPARATOR] for doc_id, text in TEXTS.items()}
    assert (
        reassemble_documents(
            (row.doc_id, row.start, np.frombuffer(row.token_ids, "<u4")) for row in rows
        )
        == expected
    )
    sequence_lengths = Counter()
    device_load = Counter()
    for row in rows:
        assert row.offset == sequence_lengths[
            row.sequence_id, row.tier
        ] and row.doc_tokens == len(expected[row.doc_id])
        sequence_lengths[row.sequence_id, row.tier] += row.length
        device_load[row.step_id, row.device] += row.length
    assert {tier for _, tier in sequence_lengths} == {32, 64, 128} and max(
        device_load.values()
    ) == 128
    assert sum(length != tier for (_, tier), length in sequence_lengths.items()) <= 4
    assert len({(row.step_id, row.tier) for row in rows}) == len(
        {row.step_id for row in rows}
    )
    assert pack(docs.repartition(7)) == rows


def test_packs_sample_corpus_with_valid_checksums_and_minimal_padding(
    spark, sample_corpus, token_ids
):
    segments = to_pandas(packed_pieces(spark, sample_corpus))
    texts = (
        read_corpus_table(spark, sample_corpus, "documents")
        .select("doc_id", "text")
        .collect()
    )
    ids_by_doc = {
        doc_id: np.array([*token_ids(text), SEPARATOR], "<u4") for doc_id, text in texts
    }
    assert segments.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    for segment in segments.itertuples():
        assert segment.ids_crc32 == zlib.crc32(
            ids_by_doc[segment.doc_id][segment.start : segment.start + segment.length]
        )
    assert (
        ~segments.groupby("sequence_id").length.sum().isin([512, 1024, 2048])
    ).sum() <= 1


def test_fills_gaps_with_whole_short_documents_before_splitting_any():
    def get_segment_lengths(packed):
        return {
            tier: [
                [segment.length for segment in sequence] for sequence in packed[tier]
            ]
            for tier in packed
        }

    assert get_segment_lengths(
        fill_tiers(make_pieces([13, 3, 6, 2, 4]), (4, 8, 16))
    ) == {16: [[13, 3]], 8: [[6, 2]], 4: [[4]]}
    assert get_segment_lengths(fill_tiers(make_pieces([15, 5]), (4, 16))) == {
        16: [[15, 1]],
        4: [[4]],
    }
    assert get_segment_lengths(
        fill_tiers(make_pieces([15, 5]), (8, 16), max_padding=1)
    ) == {16: [[15]], 8: [[5]]}


def test_balances_attention_cost_across_devices_in_each_step():
    lengths = np.random.default_rng(0).integers(1, 513, 4000).tolist()
    for step in balance_steps(
        fill_tiers(make_pieces(lengths), (512,))[512], devices=8, per_device=4
    )[:-1]:
        device_costs = np.bincount(
            [device for device, _ in step],
            [attention_cost(sequence) for _, sequence in step],
        )
        assert len(step) == 32 and device_costs.max() < 1.03 * device_costs.mean()


@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(st.just(size), st.lists(st.integers(1, size)))
    )
)
def test_segment_tree_best_fit_matches_linear_scan(case):
    context_length, lengths = case
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in bin_loads if load + length <= context_length), default=0
        )
        if best_fit_load:
            bin_loads.remove(best_fit_load)
        bin_loads.append(best_fit_load + length)
    rows = best_fit_decreasing(make_pieces(lengths), context_length)
    assert sorted(sum(segment.length for segment in row) for row in rows) == sorted(
        bin_loads
    )
    assert sorted(segment for row in rows for segment in row) == make_pieces(lengths)


@pytest.mark.parametrize(("padding", "id_type"), [(0, "uint16"), (70_000, "uint32")])
def test_token_matrices_round_trip_every_document(
    docs, tokenizer, token_ids, tmp_path, padding, id_type
):
    folder = str(tmp_path / "two words")
    index = write_token_matrices(
        docs, folder, tokenizer, SEPARATOR, 100, padding, pool_tokens=8000
    ).collect()
    matrices = {
        name: load_token_matrix(folder, name) for name in {row.matrix for row in index}
    }
    segments = []
    assert len(matrices) > 1 and sum(
        len(matrix.input_ids) for matrix in matrices.values()
    ) == len(index)
    for row in index:
        ids = matrices[row.matrix].input_ids[row.row]
        positions = matrices[row.matrix].position_ids[row.row]
        assert ids.dtype == id_type and set(ids[row.n_tokens :]) <= {padding}
        assert row.ids_crc32 == zlib.crc32(ids[: row.n_tokens].astype("<u4"))
        for doc_id, doc_start, start, end in zip(
            row.doc_ids, row.doc_starts, row.cu_seqlens, row.cu_seqlens[1:]
        ):
            assert (
                positions[start:end].tolist() == list(range(end - start))
                and doc_start % 100 == 0
            )
            segments.append((doc_id, doc_start, ids[start:end]))
    assert reassemble_documents(segments) == {
        doc_id: [*token_ids(text), SEPARATOR] for doc_id, text in TEXTS.items()
    }
    assert sum(row.n_tokens for row in index) > 0.97 * 100 * len(index)
    for ids, cu_seqlens, positions in matrices.values():
        assert cu_seqlens.tolist() == [*np.flatnonzero(positions == 0), ids.size]


def test_packing_preserves_duplicate_rows(documents, tokenizer, tmp_path):
    duplicates = documents([(1, "word"), (1, "word")])
    assert [
        row.doc_id for row in pack_in_tiers(duplicates, tokenizer, SEPARATOR).collect()
    ] == [1, 1]
    assert write_token_matrices(
        duplicates, str(tmp_path), tokenizer, SEPARATOR
    ).first().doc_ids == [1, 1]
    with pytest.raises(ConflictError, match="not empty"):
        write_token_matrices(duplicates, str(tmp_path), tokenizer, SEPARATOR)

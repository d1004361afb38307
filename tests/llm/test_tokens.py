"""Test that chunked encoding produces the same token IDs as encoding whole texts."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quakelight.errors import InputError
from quakelight.llm.tokens import CachingEncoder, TokenizerFile, load_tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, make_random_text

FRAGMENTS = [
    *"aZ9.,'!<|  \n\n\t\r\x00\x1c\x85\xa0 　éÉßÿ×İΣñ́̌漢😀",
    *("'s", "'ll", "word", " Word", "J", "<|endoftext|>", "<|ENDOFTEXT|>"),
]


@pytest.fixture(
    scope="module", params=["word_bpe_49k", "byte_bpe_50k", "unknown_split"]
)
def both(request, spark):
    """Return a function that encodes texts with both the chunked encoder and the reference tokenizer."""
    if request.param == "unknown_split":
        definition = json.loads(load_tokenizer(spark, "byte_bpe_50k").definition)
        definition["pre_tokenizer"] |= {"add_prefix_space": True, "use_regex": False}
        tokenizer_file = TokenizerFile(request.param, json.dumps(definition))
    else:
        tokenizer_file = load_tokenizer(spark, request.param)
    encoder = CachingEncoder(tokenizer_file)
    reference_tokenizer = Tokenizer.from_str(tokenizer_file.definition)

    def encode(texts: list[str | None]) -> tuple[list, list]:
        chunked_ids = [
            row.tolist()
            for _, ids in encoder.encode(pa.array(texts, pa.string()))
            for row in ids.rows()
        ]
        return chunked_ids, [
            reference_tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts
        ]

    return encode


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()
    )
)
def test_chunked_encoding_matches_reference_for_arbitrary_text(both, texts):
    chunked_ids, expected_ids = both(texts)
    assert chunked_ids == expected_ids


def test_chunked_encoding_matches_reference_with_long_texts_and_full_cache(
    both, monkeypatch
):
    monkeypatch.setattr("quakelight.llm.tokens.ROUND_BYTES", 1000)
    monkeypatch.setattr("quakelight.llm.tokens.REMEMBERED_CHUNKS", 10)
    latin1_text = " ".join(
        f"{chr(code_point)}a{chr(code_point)}" for code_point in range(0x100)
    )
    chunked_ids, expected_ids = both(
        [
            *EDGE_CASE_TEXTS,
            latin1_text,
            make_random_text(1, 20_000),
            "x" * 5000,
            make_random_text(2, 10),
        ]
    )
    assert chunked_ids == expected_ids


def test_missing_tokenizer_error_includes_file_name(spark, tmp_path):
    with pytest.raises(InputError, match="absent.json is missing"):
        load_tokenizer(spark, "absent", str(tmp_path))

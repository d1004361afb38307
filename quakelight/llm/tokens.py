"""Tokenization with a Hugging Face ``tokenizers`` file, using a cache to encode each distinct word only once.

A byte-level tokenizer pre-tokenizes text with a regex, and no token crosses a pre-token boundary. Texts are therefore
split into chunks at guaranteed boundaries, and each task caches the token ids per chunk. The result is identical to
encoding each full text without adding special tokens, at about a tenth of the cost. Other tokenizer types fall back
to encoding full texts.
"""

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from quakelight.errors import InputError
from quakelight.llm.batches import Ragged, to_ragged_bytes, iter_text_slices
from quakelight.llm.words import in_range
from quakelight.sources.files import StoragePath

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Bytes of text per cache lookup, and max cache entries. Together they keep the hash table at a million slots.
ROUND_BYTES = 2**23
REMEMBERED_CHUNKS = 400_000
MAX_CACHED_CHUNK_LENGTH = 48

# Pre-tokenizer that splits into contractions, letters, single digits and punctuation, dropping whitespace.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_SUPPORTED_PRE_TOKENIZERS = (
    {**_BYTE_LEVEL, "use_regex": True},
    {
        "type": "Sequence",
        "pretokenizers": [_WORD_SPLIT, {**_BYTE_LEVEL, "use_regex": False}],
    },
)
_SUPPORTED_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
_PLAIN_WORD = re.compile(f" ?[{_LATIN_LETTERS}]+")
_UNSPLITTABLE_TOKEN = re.compile(r"<[\w|/]+>", re.ASCII)


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer's JSON definition, serialized to the executors so they don't need access to the file."""

    name: str
    definition: str = field(repr=False)

    @property
    def version(self) -> str:
        """The name plus a content hash, so counts from a modified vocabulary are tracked separately."""
        return (
            f"{self.name}@{hashlib.sha256(self.definition.encode()).hexdigest()[:12]}"
        )


def load_tokenizer(
    spark: SparkSession, name: str, folder: str | None = None
) -> TokenizerFile:
    """Load ``<name>.json`` from ``folder``, which defaults to the local directory set in ``TOKENIZER_DIR``."""
    if not folder and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise InputError(
            f"name the folder of tokenizer {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    source = (
        StoragePath(
            spark,
            folder or f"file:{os.path.abspath(os.environ[TOKENIZER_DIR_ENV_VAR])}",
        )
        / f"{name}.json"
    )
    if not source.exists():
        raise InputError(f"tokenizer {source.path} is missing")
    return TokenizerFile(name, source.read_text())


class CachingEncoder:
    """A per-task tokenizer with a bounded cache of encoded chunks."""

    def __init__(self, tokenizer_file: TokenizerFile):
        self._tokenizer = Tokenizer.from_str(tokenizer_file.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._chunks = pa.array([], pa.binary())
        self._ids = pa.array([], pa.large_binary())
        self._may_cut = _supports_chunking(json.loads(tokenizer_file.definition))
        if self._may_cut:
            self._spelling = {
                ord(letter): self._spelled(letter) for letter in _LATIN_LETTERS
            }
            self._spelling[ord(" ")] = self._spelled(" a")[:-1] or None

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, Ragged]]:
        """Yield consecutive row slices with their 32-bit token ids. Null text produces no tokens."""
        for batch_rows, batch in iter_text_slices(texts, ROUND_BYTES):
            slices = [
                (rows, *self._chunked(part))
                for rows, part in iter_text_slices(batch.as_binary())
            ]
            ids = self._ids_of([chunks.dictionary for _, chunks, _ in slices])
            for rows, chunks, chunk_offsets in slices:
                tokens = to_ragged_bytes(ids.take(chunks.indices), np.uint32)
                ids = ids[len(chunks.dictionary) :]
                rows = slice(
                    batch_rows.start + rows.start, batch_rows.start + rows.stop
                )
                yield rows, Ragged(tokens.values, tokens.bounds[chunk_offsets])

    def _chunked(self, texts: Ragged) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into dictionary-encoded chunks and return them with the index of each text's first chunk."""
        offsets = (
            _find_chunk_boundaries(*texts) if self._may_cut else np.unique(texts.bounds)
        )
        return Ragged(
            texts.values, offsets
        ).as_binary().dictionary_encode(), np.searchsorted(offsets, texts.bounds)

    def _ids_of(self, chunks: list[pa.BinaryArray]) -> pa.LargeBinaryArray:
        """Return each chunk's token ids, dictionary-encoding against the cache so only misses are tokenized."""
        n_cached = len(self._chunks)
        dict_encoded = pa.concat_arrays([self._chunks, *chunks]).dictionary_encode()
        misses = dict_encoded.dictionary[n_cached:].to_numpy(zero_copy_only=False)
        ids = pa.concat_arrays(
            [
                self._ids,
                pa.array(
                    map(self._encode_chunk, misses), self._ids.type, size=len(misses)
                ),
            ]
        )
        if n_cached < REMEMBERED_CHUNKS:
            is_cacheable = pc.less_equal(
                pc.binary_length(dict_encoded.dictionary), MAX_CACHED_CHUNK_LENGTH
            )
            cache_indices = pc.indices_nonzero(is_cacheable)[:REMEMBERED_CHUNKS]
            self._chunks, self._ids = dict_encoded.dictionary.take(
                cache_indices
            ), ids.take(cache_indices)
        # Arrow's allocator would otherwise retain the hash table memory from every batch.
        pa.default_memory_pool().release_unused()
        return ids.take(dict_encoded.indices[n_cached:])

    def _encode_chunk(self, chunk: bytes) -> bytes:
        text = chunk.decode(errors="replace")
        if self._may_cut and _PLAIN_WORD.fullmatch(text):
            ids = [
                token.id
                for token in self._model.tokenize(text.translate(self._spelling))
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def _spelled(self, word: str) -> str:
        """Normalize and pre-tokenize a word into the form the tokenizer's model receives."""
        normalizer = self._tokenizer.normalizer
        normalized = normalizer.normalize_str(word) if normalizer else word
        return self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)[0][0]


def _supports_chunking(definition: dict) -> bool:
    """Check that :func:`_find_chunk_boundaries` is valid for a tokenizer and Latin words can be mapped per letter."""
    normalizer = definition["normalizer"] or {"normalizers": []}
    return (
        definition["pre_tokenizer"] in _SUPPORTED_PRE_TOKENIZERS
        and all(
            step in _SUPPORTED_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and not definition["model"].get("dropout")
        and all(
            _UNSPLITTABLE_TOKEN.fullmatch(token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in definition["added_tokens"]
        )
    )


def _find_chunk_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus the offsets where both supported pre-tokenizers split regardless of context."""
    is_alnum = in_range(data | 32, "a", "z") | in_range(data, "0", "9")
    # UTF-8 lead bytes 0xC3 to 0xE0 never start a whitespace character.
    is_word_start = is_alnum | in_range(data, "\xc3", "\xe0")
    is_visible = in_range(data, "!", "~")
    is_space = data == ord(" ")
    is_newline = data == ord("\n")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_space[:-1] & is_word_start[1:]
    is_boundary[1:-1] |= is_visible[:-1] & (is_space | is_newline)[1:]
    is_boundary[1:-1] |= is_alnum[:-1] & ((data == ord(".")) | (data == ord(",")))[1:]
    is_boundary[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_word_start[2:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)

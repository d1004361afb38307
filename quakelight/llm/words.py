"""64-bit hashing of words and word n-grams. Words are delimited by ASCII whitespace."""

import numpy as np

from quakelight.llm.batches import Ragged, lengths_to_offsets, concat_ranges

# SplitMix64 constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def in_range(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes between the characters ``low`` and ``high``, inclusive."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | in_range(data, "\t", "\r")


def lower_ascii(texts: Ragged) -> Ragged:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return Ragged(
        texts.values + 32 * in_range(texts.values, "A", "Z").view(np.uint8),
        texts.bounds,
    )


def hash_words(texts: Ragged) -> Ragged:
    """Return the word hashes of each text, in order."""
    is_space = is_whitespace(texts.values)
    can_start = np.append(True, is_space)
    can_end = np.append(is_space, True)
    can_start[texts.bounds] = can_end[texts.bounds] = True
    starts = np.flatnonzero(can_start[:-1] & ~is_space)
    ends = np.flatnonzero(can_end[1:] & ~is_space) + 1
    return Ragged(
        _hash_spans(texts.values, starts, ends - starts),
        np.searchsorted(starts, texts.bounds),
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each span in 8-byte blocks, mixing in the remaining length to make block hashes position-dependent."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    n_blocks = (lengths + 7) >> 3
    block_offsets = 8 * concat_ranges(n_blocks)
    remaining = np.repeat(lengths, n_blocks) - block_offsets
    blocks = (
        uint64_view[np.repeat(starts, n_blocks) + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return np.add.reduceat(
        mix64(mix64(blocks) + remaining.view(np.uint64)),
        lengths_to_offsets(n_blocks)[:-1],
    )


def ngram_starts(words: Ragged, size: int) -> Ragged:
    """For each text, return the start indices in ``words.values`` of its n-grams of ``size`` words."""
    counts = np.maximum(words.lengths - size + 1, 0)
    return Ragged.of_lengths(
        np.repeat(words.bounds[:-1], counts) + concat_ranges(counts), counts
    )


def hash_ngrams(words: Ragged, starts: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` words at each start index."""
    n_windows = max(len(words.values) - size + 1, 0)
    hashes = words.values[:n_windows]
    for offset in range(1, size):
        hashes = hashes * _GOLDEN_GAMMA + words.values[offset : offset + n_windows]
    return mix64(hashes[starts])


def shingle_sets(texts: Ragged, size: int) -> Ragged:
    """Return the sorted, distinct hashes of each lowercased text's shingles of ``size`` words.

    A text with at least one but fewer than ``size`` words is padded to a single shingle.
    """
    words = hash_words(lower_ascii(texts))
    pad_counts = np.where(words.lengths > 0, np.maximum(size - words.lengths, 0), 0)
    if pad_counts.any():
        padded = np.insert(words.values, np.repeat(words.bounds[1:], pad_counts), 0)
        words = Ragged.of_lengths(padded, words.lengths + pad_counts)
    starts = ngram_starts(words, size)
    shingles = Ragged(hash_ngrams(words, starts.values, size), starts.bounds)
    for row in shingles.rows():
        row.sort()
    is_first_occurrence = np.ones(len(shingles.values) + 1, bool)
    is_first_occurrence[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first_occurrence[shingles.bounds] = True
    return shingles.where(is_first_occurrence[:-1])

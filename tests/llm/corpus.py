"""Synthetic text data and helpers for the tests."""

import random
import re
import string

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO\nthree",
    "Ünï çödé 漢字 😀\xa0x y",
    "a\x00b",
    "12 345 !?",
)

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_random_text(seed: int, n_words: int, alphabet: str = "aeioulmnrst") -> str:
    """Generate a text of random words in which repeated n-grams are unlikely."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return a copy of ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")

"""Vectorized character classification and tokenization for batches of texts in any Unicode script."""

import unicodedata
from collections.abc import Sequence
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np

from keepwatch.llm.arrays import GOLDEN_GAMMA, Ragged, lengths_to_offsets, mix64

# Character classes. Values >= LOWER are letters; caseless letters are classified as LOWER.
SPACE, SYMBOL, DIGIT, MARK, LOWER, UPPER, IDEOGRAPH = range(7)
# Token types.
_SYMBOLS, _WORD, _SINGLE = 1, 2, 3

Texts = Sequence[str]


class Characters(NamedTuple):
    """The code points of each text, with one trailing space appended, and their character classes."""

    codes: Ragged
    kinds: np.ndarray


class Tokens(NamedTuple):
    """The 64-bit token hashes of each text, and the classes of each token's first and last characters."""

    hashes: Ragged
    first_kinds: np.ndarray
    last_kinds: np.ndarray


@lru_cache(maxsize=4)
def _hash_powers(count: int) -> np.ndarray:
    return np.cumprod(np.full(count, GOLDEN_GAMMA))


@cache
def _kind(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return IDEOGRAPH
    if category in ("Lu", "Lt"):
        return UPPER
    return {"L": LOWER, "M": MARK, "N": DIGIT, "P": SYMBOL, "S": SYMBOL}.get(
        category[0], SPACE
    )


def encode_characters(texts: Texts) -> Characters:
    """Encode texts as lowercased code points, with character classes that reflect the original case."""
    joined = " ".join([*texts, ""]).encode("utf-32-le")
    codes = np.frombuffer(joined, np.uint32).astype(np.int64)
    counts = np.bincount(codes)
    unique_codes = np.flatnonzero(counts).tolist()
    kind_lookup = np.zeros(len(counts), np.uint8)
    lowercase_lookup = np.zeros(len(counts), np.uint64)
    kind_lookup[unique_codes] = [_kind(chr(code)) for code in unique_codes]
    lowercase_lookup[unique_codes] = [
        ord(chr(code).lower()[0]) for code in unique_codes
    ]
    offsets = lengths_to_offsets(np.array([len(text) + 1 for text in texts], np.int64))
    return Characters(
        Ragged(lowercase_lookup.take(codes), offsets), kind_lookup.take(codes)
    )


def tokenize(texts: Texts, *, symbols: bool) -> Tokens:
    """Split texts into word tokens, also emitting runs of punctuation and other symbols if ``symbols`` is set.

    A word is a run of letters, marks and digits, or a single ideograph. Hashes are case-insensitive.
    """
    codes, kinds = encode_characters(texts)
    token_types = np.minimum(kinds, _WORD) + (kinds == IDEOGRAPH)
    in_token = token_types >= (_SYMBOLS if symbols else _WORD)
    is_boundary = (token_types != np.roll(token_types, 1)) | (token_types == _SINGLE)
    starts = np.flatnonzero(in_token & is_boundary)
    ends = np.flatnonzero(in_token & np.roll(is_boundary, -1))

    # One polynomial prefix hash over all characters gives every token's hash, up to a power of the base.
    num_chars = len(kinds)
    powers = _hash_powers(1 << num_chars.bit_length())[:num_chars]
    terms = codes.values * powers
    prefix_hashes = np.cumsum(terms)
    offset_correction = powers[num_chars - 1 - starts] * np.uint64(
        pow(int(GOLDEN_GAMMA), -num_chars, 2**64)
    )
    hashes = mix64(
        (prefix_hashes[ends] - prefix_hashes[starts] + terms[starts])
        * offset_correction
    )
    return Tokens(
        Ragged(hashes, np.searchsorted(starts, codes.offsets)),
        kinds[starts],
        kinds[ends],
    )


def words(texts: Texts) -> Ragged:
    """Return the word hashes of each text."""
    return tokenize(texts, symbols=False).hashes

"""Byte-level BPE tokenizer with a pretrained vocabulary that is loaded once and shipped with the job."""

import base64
import os
import re
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import tiktoken

from keepwatch.errors import ConfigurationError

_TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
_DEFAULT_FILE = "byte_bpe_50k.tiktoken"
# GPT-2 pre-tokenization pattern, applied before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Split longer whitespace or non-whitespace runs to avoid a regex stack overflow or quadratic runtime.
_MAX_RUN_LENGTH = 10_000
_LONG_RUN_PATTERN = re.compile(rf"\s{{{_MAX_RUN_LENGTH}}}|\S{{{_MAX_RUN_LENGTH}}}")


@dataclass(frozen=True)
class BytePairTokenizer:
    """Encodes text as token ids. ``ranks`` holds the contents of a tiktoken rank file."""

    ranks: bytes
    pattern: str = _SPLIT_PATTERN

    @classmethod
    def from_file(cls, path: str | None = None) -> "BytePairTokenizer":
        """Load a rank file on the driver, defaulting to the 50k vocabulary in the ``TOKENIZER_DIR`` directory."""
        if path is None and _TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ConfigurationError(
                f"Give a tokenizer's rank file, or set {_TOKENIZER_DIR_ENV_VAR} to its folder."
            )
        return cls(
            Path(
                path or Path(os.environ[_TOKENIZER_DIR_ENV_VAR], _DEFAULT_FILE)
            ).read_bytes()
        )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.ranks.splitlines())
        }
        return tiktoken.Encoding(
            "corpus", pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def __call__(self, text: str) -> list[int]:
        """Encode ``text`` and append the end-of-text id (the first unused id). Empty text returns an empty list."""
        starts = [
            start
            for start in range(0, len(text), _MAX_RUN_LENGTH)
            if not start or _LONG_RUN_PATTERN.match(text, start)
        ]
        token_ids = []
        for start, end in pairwise([*starts, len(text)]):
            token_ids += self._encoding.encode_ordinary(text[start:end])
        if token_ids:
            token_ids.append(self._encoding.n_vocab)
        return token_ids

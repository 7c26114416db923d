"""Licence notice detection using conditional compression.

A candidate block is a span of text that matches the prefilter and has a high density of template bigrams. Each block is
compressed with each template as a Zstandard raw dictionary, and the templates are ranked by bytes saved. Compression is
barely affected by a changed version number or an added "not", so the top templates are then verified by a word diff.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import cached_property
from itertools import pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from keepwatch.llm.frames import Columns, with_text_columns
from keepwatch.llm.license_templates import (
    PREFILTER_PATTERN,
    TEMPLATES,
    LicenseTemplate,
)
from keepwatch.llm.text import Texts

_NOTICE_SCHEMA = """license: string, span_start: long, span_end: long, saved_bytes: int, similarity: double,
    missing_words: string, added_words: string, confirmed: boolean"""
_WORD_PATTERN = re.compile(r"[^\W_]+(?:\.\d+)*")
_SPELLING_VARIANTS = {"licence": "license", "licenced": "licensed"}
# Adding or removing any of these words changes the licence. The template's version numbers are also critical.
_CRITICAL_WORDS = frozenset(
    "no not never only except without lesser affero nc nd sa noncommercial noderivatives sharealike".split()
)
_SPAN_KEY = attrgetter("span_start", "span_end")
_MAX_GAP = 12
_COMPRESSION_LEVEL = 9
# Zstandard leaves very short blocks uncompressed regardless of the dictionary. Padding forces compression.
_PADDING = bytes(32)

Words = list[str]


class LicenseNotice(NamedTuple):
    """A licence match from ``span_start`` to ``span_end`` (exclusive), with its differences from the template."""

    license: str
    span_start: int
    span_end: int
    saved_bytes: int
    similarity: float
    missing_words: str
    added_words: str
    confirmed: bool


def _normalise_words(words: Sequence[str]) -> Words:
    return [_SPELLING_VARIANTS.get(word, word) for word in map(str.lower, words)]


def _encode_words(words: Words) -> bytes:
    return f" {' '.join(words)} ".encode()


@dataclass(frozen=True)
class LicenseScanner:
    """Scans texts for licence ``templates``, each of which must match the prefilter regex ``cues``.

    Templates are ranked by how well they compress a block, then diffed against it in batches of ``winners`` until one
    reaches ``least_similarity``. The notice is confirmed if it also reaches ``confirmed_similarity`` and no version
    number, negation or restriction differs.
    """

    templates: Sequence[LicenseTemplate] = TEMPLATES
    cues: str = PREFILTER_PATTERN
    winners: int = 4
    least_similarity: float = 0.7
    confirmed_similarity: float = 0.9

    def __post_init__(self):
        tokenized_templates = zip(self.templates, self._wordings, strict=True)
        if unmatched := [
            template.license
            for template, words in tokenized_templates
            if not self._has_cue(words)
        ]:
            raise ValueError(
                f"The cues would hide a template of {', '.join(unmatched)}."
            )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add ``notices``, an array with one ``LicenseNotice`` struct per notice in the full ``text``, in order.

        Spans are 0-based character offsets. Case, punctuation, line breaks and comment markers are ignored, and ties
        go to the earlier template. Null or empty texts get an empty array. All rows are preserved, including
        duplicates, and an existing ``notices`` column is replaced.
        """
        return with_text_columns(
            docs, self._scan, f"notices array<struct<{_NOTICE_SCHEMA}>>"
        )

    @cached_property
    def _wordings(self) -> list[Words]:
        return [
            _normalise_words(_WORD_PATTERN.findall(template.text))
            for template in self.templates
        ]

    @cached_property
    def _known_pairs(self) -> set[tuple[str, str]]:
        return {bigram for words in self._wordings for bigram in pairwise(words)}

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        """A baseline compressor with no dictionary, followed by one compressor per template."""
        dict_type = zstandard.DICT_TYPE_RAWCONTENT
        dictionaries = [
            None,
            *(
                zstandard.ZstdCompressionDict(_encode_words(words), dict_type)
                for words in self._wordings
            ),
        ]
        return [
            zstandard.ZstdCompressor(_COMPRESSION_LEVEL, zdict, write_dict_id=False)
            for zdict in dictionaries
        ]

    def _scan(self, texts: Texts) -> Columns:
        prefilter_mask = pc.match_substring_regex(
            pa.array(texts, pa.large_string()), self.cues, ignore_case=True
        ).to_pylist()
        return [
            [
                list(self._notices(text)) if is_candidate else []
                for text, is_candidate in zip(texts, prefilter_mask, strict=True)
            ]
        ]

    def _notices(self, text: str) -> Iterator[LicenseNotice]:
        """Yield a text's notices in order. Long blocks are scanned in overlapping windows to keep the cost linear."""
        word_matches = list(_WORD_PATTERN.finditer(text))
        words = _normalise_words([match[0] for match in word_matches])
        stride = 2 * max(map(len, self._wordings))
        for start, end in self._blocks(words, 0, len(words)):
            while start < end:
                notices = sorted(
                    self._notices_among(words, start, min(start + 2 * stride, end)),
                    key=_SPAN_KEY,
                )
                start += stride
                for notice in [
                    candidate for candidate in notices if candidate.span_start < start
                ]:
                    span_start, span_end = _SPAN_KEY(notice)
                    yield notice._replace(
                        span_start=word_matches[span_start].start(),
                        span_end=word_matches[span_end - 1].end(),
                    )
                    start = max(start, span_end)

    def _notices_among(
        self, words: Words, start: int, end: int
    ) -> Iterator[LicenseNotice]:
        """Yield the best notice in each block, then search the remaining words before and after it."""
        blocks = self._blocks(words, start, end)
        while blocks:
            start, end = blocks.pop()
            if notice := self._best_notice(words[start:end]):
                span_start = start + notice.span_start
                span_end = start + notice.span_end
                yield notice._replace(span_start=span_start, span_end=span_end)
                blocks += self._blocks(words, start, span_start) + self._blocks(
                    words, span_end, end
                )

    def _blocks(self, words: Words, start: int, end: int) -> list[tuple[int, int]]:
        match_positions = start + np.flatnonzero(
            [bigram in self._known_pairs for bigram in pairwise(words[start:end])]
        )
        runs = np.split(
            match_positions, np.flatnonzero(np.diff(match_positions) > _MAX_GAP) + 1
        )
        spans = [(int(run[0]), int(run[-1]) + 2) for run in runs if len(run)]
        return [
            (span_start, span_end)
            for span_start, span_end in spans
            if self._has_cue(words[span_start:span_end])
        ]

    def _has_cue(self, words: Words) -> bool:
        return re.search(self.cues, " ".join(words), re.IGNORECASE) is not None

    def _best_notice(self, block: Words) -> LicenseNotice | None:
        payload = _PADDING + _encode_words(block)
        baseline_size, *sizes_with_template = (
            len(compressor.compress(payload)) for compressor in self._compressors
        )
        savings = baseline_size - np.array(sizes_with_template)
        ranking = np.argsort(-savings, kind="stable")[: np.count_nonzero(savings > 0)]
        for offset in range(0, len(ranking), self.winners):
            candidates = [
                self._compare(i, block, int(savings[i]))
                for i in ranking[offset : offset + self.winners]
            ]
            if matches := [
                notice
                for notice in candidates
                if notice and notice.similarity >= self.least_similarity
            ]:
                return max(
                    matches,
                    key=lambda notice: (
                        notice.confirmed,
                        notice.similarity * (notice.span_end - notice.span_start),
                    ),
                )
        return None

    def _compare(
        self, template_index: int, block: Words, saved_bytes: int
    ) -> LicenseNotice | None:
        """Diff a template against the matching part of the block. The returned span uses word offsets."""
        template_words = self._wordings[template_index]
        anchor = SequenceMatcher(
            None, block, template_words, autojunk=False
        ).find_longest_match()
        if anchor.size < min(2, len(template_words)):
            return None
        slack = len(template_words) // 4 + 1
        start = max(anchor.a - anchor.b - slack, 0)
        window = block[start : anchor.a - anchor.b + len(template_words) + slack]
        *matches, _ = SequenceMatcher(
            None, window, template_words, autojunk=False
        ).get_matching_blocks()
        match_start = matches[0].a
        match_end = matches[-1].a + matches[-1].size
        matched_in_window = {
            match.a + offset for match in matches for offset in range(match.size)
        }
        matched_in_template = {
            match.b + offset for match in matches for offset in range(match.size)
        }
        added = [
            window[i]
            for i in range(match_start, match_end)
            if i not in matched_in_window
        ]
        missing = [
            word
            for i, word in enumerate(template_words)
            if i not in matched_in_template
        ]

        similarity = len(matched_in_template) / max(
            len(template_words), match_end - match_start
        )
        has_critical_diff = _CRITICAL_WORDS.intersection(added + missing) or any(
            word[-1].isdigit() for word in missing
        )
        confirmed = similarity >= self.confirmed_similarity and not has_critical_diff
        span = (start + match_start, start + match_end)
        differences = (" ".join(missing), " ".join(added))
        return LicenseNotice(
            self.templates[template_index].license,
            *span,
            saved_bytes,
            similarity,
            *differences,
            confirmed,
        )

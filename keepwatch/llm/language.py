"""Two-stage language identification: predict the family, then the language using one-vs-one classifiers.

All classifiers are linear SVMs on hashed character n-grams. Within-family classifiers are trained only on that family's
languages, so they learn the features that distinguish closely related languages rather than those they share.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwatch.llm.arrays import GOLDEN_GAMMA, Ragged, hash_to_slots
from keepwatch.llm.calibration import Sigmoid
from keepwatch.llm.frames import Columns, sample_texts, with_text_columns
from keepwatch.llm.svm import SparseExamples, Solver
from keepwatch.llm.text import LOWER, MARK, Texts, encode_characters
from keepwatch.runtime import scratch_scope

UNDETERMINED = "und"
# ISO 639-1 codes of closely related languages, by family.
FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "austronesian": ("id", "jv", "ms", "su", "tl"),
}

_MAX_NGRAM_ORDER = 4
_PASSAGE_CHARACTERS = 48
_CONFIDENCE = Sigmoid(2.0)


def _ngram_slots(texts: Texts, bits: int) -> tuple[Ragged, np.ndarray]:
    """Return the hash slots of the n-grams ending at each character, and whether each text contains a letter.

    Case is ignored, and consecutive non-word characters are collapsed into one space.
    """
    char_codes, char_classes = encode_characters(texts)
    in_word = char_classes >= MARK
    chars = char_codes.holding(char_codes.values * in_word).where(
        in_word | np.roll(in_word, 1)
    )
    slots = np.empty((_MAX_NGRAM_ORDER, len(chars.values)), np.int64)
    ngram_hashes = np.zeros_like(chars.values)
    for order in range(_MAX_NGRAM_ORDER):
        ngram_hashes = chars.holding(ngram_hashes).shifted(1)
        ngram_hashes += chars.values
        ngram_hashes += np.uint64(order)
        ngram_hashes *= GOLDEN_GAMMA
        slots[order] = hash_to_slots(ngram_hashes, bits)
    return (
        chars.holding(slots.T),
        np.maximum.reduceat(char_classes, char_codes.offsets[:-1]) >= LOWER,
    )


def _length_scale_factors(lengths: np.ndarray) -> np.ndarray:
    """Return factors that average a long text's passage margins and downweight short texts as weaker evidence."""
    return np.sqrt(
        np.minimum(lengths, _PASSAGE_CHARACTERS) / _MAX_NGRAM_ORDER
    ) / np.maximum(lengths, 1)


def _featurize_passages(texts: Texts, bits: int) -> SparseExamples:
    """Split texts into short passages and featurize them. Long examples are too easy to generalise to short texts."""
    ngrams, _ = _ngram_slots(texts, bits)
    offsets, text_indices = ngrams.passages(_PASSAGE_CHARACTERS)
    slots, counts = Ragged(ngrams.values.ravel(), offsets * _MAX_NGRAM_ORDER).counted()
    return SparseExamples(
        slots,
        (counts * _length_scale_factors(np.diff(offsets))[slots.owners]).astype(
            np.float32
        ),
        text_indices,
    )


def _one_vs_one_codes(num_classes: int) -> np.ndarray:
    one_hot = np.eye(num_classes)
    return np.array(
        [one_hot[i] - one_hot[j] for i, j in combinations(range(num_classes), 2)]
    ).reshape(-1, num_classes)


def _one_vs_rest_codes(num_classes: int) -> np.ndarray:
    return (
        2 * np.eye(num_classes) - 1
        if num_classes > 2
        else _one_vs_one_codes(num_classes)
    )


@dataclass(frozen=True)
class MulticlassSvm:
    """Binary SVMs that classify texts into ``names``. ``signs`` is the coding matrix of shape (SVMs, classes)."""

    names: Sequence[str]
    signs: np.ndarray
    weights: np.ndarray

    def decide(self, ngrams: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's class and confidence, chosen by largest minimum margin. Ties go to the first class."""
        weight_sums = np.array(
            [
                self.weights.take(slots.ravel("K"), axis=1).sum(axis=1)
                for slots in ngrams
            ]
        )
        margins = (
            weight_sums
            * _length_scale_factors(np.array([len(slots) for slots in ngrams]))[:, None]
            + self.weights[:, -1]
        )
        min_margins = np.array(
            [
                (margins * signs)[:, signs != 0].min(axis=1, initial=np.inf)
                for signs in self.signs.T
            ]
        )
        return np.array(self.names, object)[min_margins.argmax(axis=0)], _CONFIDENCE(
            min_margins.max(axis=0)
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A family classifier (None if there was no training data) and one language classifier per family."""

    families: MulticlassSvm | None
    languages: Mapping[str, MulticlassSvm]
    hash_bits: int

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its confidence ``score`` from 0 to 1 and its ``family``, based on the full ``text``.

        Texts that are null or contain no letters get ``und``, a score of 0 and a null family, as do all texts if there
        was no training data. Ties are broken alphabetically. All rows are preserved, including duplicates, and
        existing columns with these names are replaced.
        """
        return with_text_columns(
            docs, self._predict, "lang_pred string, score double, family string"
        )

    def _predict(self, texts: Texts) -> Columns:
        ngrams, has_letter = _ngram_slots(texts, self.hash_bits)
        rows = ngrams.rows()
        valid_indices = np.flatnonzero(has_letter)
        languages = np.full(len(texts), UNDETERMINED, object)
        families = np.full(len(texts), None, object)
        scores = np.zeros(len(texts))
        if self.families and len(valid_indices):
            families[valid_indices], scores[valid_indices] = self.families.decide(
                [rows[i] for i in valid_indices]
            )
            for family in set(families[valid_indices]):
                row_indices = np.flatnonzero(families == family)
                languages[row_indices], confidence = self.languages[family].decide(
                    [rows[i] for i in row_indices]
                )
                scores[row_indices] *= confidence
        return languages, scores, families


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> dict[str, list[str]]:
    family_by_code = {
        code: family for family, codes in families.items() for code in codes
    }
    groups: dict[str, list[str]] = {}
    for language in languages:
        code = language.lower().replace("_", "-").split("-")[0]
        groups.setdefault(
            family_by_code.get(language) or family_by_code.get(code, code), []
        ).append(language)
    return dict(sorted(groups.items()))


@scratch_scope()
def fit_language_identifier(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    texts_per_language: int = 300,
    hash_bits: int = 17,
    solver: Solver = Solver(cost=0.1, rounds=3, shard_bytes=1 << 18),
) -> LanguageIdentifier:
    """Train on ``text`` and ``lang``, using up to about ``texts_per_language`` distinct, full texts per language.

    Rows with no language or no letters are ignored. A language not listed in ``families`` forms its own family with
    its regional variants, such as ``zh`` with ``zh-TW``.
    """
    labelled = docs.select("text", F.col("lang").cast("string").alias("label"))
    valid_docs = labelled.where(
        (F.col("label") != UNDETERMINED) & F.col("text").rlike(r"\p{L}")
    )
    sample = sample_texts(valid_docs, texts_per_language)
    languages = sorted(row.label for row in sample.select("label").distinct().collect())
    if not languages:
        return LanguageIdentifier(None, {}, hash_bits)

    # Each classifier spec is a tuple of (class names, coding matrix, languages in each class).
    groups = _group_by_family(languages, families)
    specs = [(list(groups), _one_vs_rest_codes(len(groups)), list(groups.values()))]
    specs += [
        (members, _one_vs_one_codes(len(members)), members)
        for members in groups.values()
    ]
    signs = [
        codes @ np.array([np.isin(languages, langs) for langs in class_langs])
        for _, codes, class_langs in specs
    ]

    indexed_sample = sample.withColumn(
        "label", F.array_position(F.lit(languages), F.col("label")) - 1
    )
    weights = solver.fit(
        indexed_sample,
        partial(_featurize_passages, bits=hash_bits),
        np.vstack(signs),
        2**hash_bits,
    )
    weight_blocks = np.split(weights, np.cumsum([len(rows) for rows in signs])[:-1])
    family_svm, *language_svms = (
        MulticlassSvm(names, codes, block)
        for (names, codes, _), block in zip(specs, weight_blocks, strict=True)
    )
    return LanguageIdentifier(
        family_svm, dict(zip(groups, language_svms, strict=True)), hash_bits
    )

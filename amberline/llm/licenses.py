"""Detect license texts and notices in documents using the Dice coefficient of word bigrams.

For a passage with ``a`` bigrams, a template with ``b`` and ``c`` in common, the coefficient is ``2c / (a + b)``.
To reach a threshold ``t``, both ``a`` and ``c`` must be at least ``b * t / (2 - t)``, and ``a`` at most
``b * (2 - t) / t``. These bounds prune nearly every template for a document and limit the candidate passages for
the remaining templates, with no false negatives.
"""

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, sort_array

from amberline.functions.kernels import apply_arrow_kernel
from amberline.llm.documents import null_to_empty
from amberline.llm.license_templates import TEMPLATES, LicenseTemplate
from amberline.llm.tasks import pickle_by_value

MIN_DICE = 0.8
# Templates are serialized with every task, so their total size is capped.
MAX_TEMPLATE_CHARS = 16 << 20

_WORD_PATTERN = re.compile(r"[^\W_]+")
_ROUNDING_TOLERANCE = 1e-9
_MATCHES_SCHEMA = (
    "array<struct<license_id: string, dice: double, first_word: long, n_words: long>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Add ``license_matches`` (in text order) and ``licenses`` (their sorted distinct ids), without a shuffle.

    A match is a passage of ``n_words`` normalised words starting at the zero-based index ``first_word``, with its
    ``license_id`` and ``dice`` score. Case, punctuation, line breaks and comment markers are ignored. Overlapping
    matches are ranked by shared minus differing bigrams, with ties broken by passage position, then template order.

    Null or empty text has no matches, and long text is not truncated. Rows are processed independently. Other
    columns pass through unless they have the same name as an output column.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"Templates may have {MAX_TEMPLATE_CHARS} characters in all; scan for them in parts"
        )
    index = _TemplateIndex(templates, min_dice)

    def scan_batch(texts: pa.Array) -> pa.Array:
        fields = {
            "license_id": pa.string(),
            "dice": pa.float64(),
            "first_word": pa.int64(),
            "n_words": pa.int64(),
        }
        matches = [
            index.matches(normalize_words(text.as_py().decode(errors="replace")))
            for text in texts
        ]
        return pa.array(matches, pa.list_(pa.struct(fields)))

    scanned = docs.withColumn(
        "license_matches",
        apply_arrow_kernel(
            pickle_by_value(scan_batch), _MATCHES_SCHEMA, null_to_empty().cast("binary")
        ),
    )
    return scanned.withColumn(
        "licenses", sort_array(array_distinct(col("license_matches")["license_id"]))
    )


def normalize_words(text: str) -> list[str]:
    """Split text into alphanumeric tokens, normalising case, Unicode form and the spelling "licence"."""
    return _WORD_PATTERN.findall(
        unicodedata.normalize("NFKC", text).casefold().replace("licence", "license")
    )


class _TemplateIndex:
    def __init__(self, templates: Sequence[LicenseTemplate], min_dice: float):
        self.min_dice = min_dice
        self.license_ids = [template.license_id for template in templates]
        self.phrases = [
            [_join_padded(normalize_words(phrase)) for phrase in template.phrases]
            for template in templates
        ]
        self.numbers: dict[tuple[str, str], int] = {}
        self.counts: list[Counter[int]] = []
        for template in templates:
            bigrams = pairwise(normalize_words(template.text))
            self.counts.append(
                Counter(
                    self.numbers.setdefault(bigram, len(self.numbers))
                    for bigram in bigrams
                )
            )
        if not all(self.counts):
            raise ValueError("A template needs at least two words")
        self.least_shared = [
            counts.total() * min_dice / (2 - min_dice) - _ROUNDING_TOLERANCE
            for counts in self.counts
        ]
        self.postings: list[list[tuple[int, int]]] = [[] for _ in self.numbers]
        for template, counts in enumerate(self.counts):
            for bigram, count in counts.items():
                self.postings[bigram].append((template, count))

    def matches(self, words: list[str]) -> list[tuple[str, float, int, int]]:
        bigrams = list(map(self.numbers.get, pairwise(words), repeat(-1)))
        max_shared: Counter[int] = Counter()
        for bigram in set(bigrams) - {-1}:
            for template_idx, count in self.postings[bigram]:
                max_shared[template_idx] += count
        candidates = []
        for template_idx, shared in max_shared.items():
            if shared >= self.least_shared[template_idx]:
                candidates += self._passages(template_idx, np.array(bigrams), words)
        covered, selected = bytearray(len(words)), []
        for _, start, template_idx, end, dice in sorted(candidates):
            if covered.find(1, start, end) < 0:
                covered[start:end] = b"\1" * (end - start)
                selected.append(
                    (self.license_ids[template_idx], dice, start, end - start)
                )
        return sorted(selected, key=lambda match: match[2])

    def _passages(
        self, template_idx: int, bigrams: np.ndarray, words: list[str]
    ) -> Iterator[tuple]:
        """Yield the best passage at each start position, if it matches the template.

        The first element of each tuple is the sort key used to resolve overlapping matches.
        """
        counts = self.counts[template_idx]
        phrases = self.phrases[template_idx]
        positions = np.flatnonzero(np.isin(bigrams, list(counts)))
        lengths, shared = _find_best_passages(
            positions,
            _last_saturated_starts(positions, bigrams[positions], counts),
            counts,
            self.min_dice,
        )
        total_sizes = lengths + counts.total()
        for hit in np.flatnonzero(
            2 * shared >= self.min_dice * total_sizes - _ROUNDING_TOLERANCE
        ):
            start, end = int(positions[hit]), int(positions[hit] + lengths[hit] + 1)
            if all(phrase in _join_padded(words[start:end]) for phrase in phrases):
                yield total_sizes[hit] - 3 * shared[
                    hit
                ], start, template_idx, end, 2 * shared[hit] / total_sizes[hit]


def _join_padded(words: list[str]) -> str:
    """Join words with spaces and pad both ends, so substring searches match only whole words."""
    return f" {' '.join(words)} "


def _last_saturated_starts(
    positions: np.ndarray, bigrams: np.ndarray, counts: Counter[int]
) -> np.ndarray:
    """Return, for each hit, the last passage start for which its bigram is already saturated, or -1.

    A bigram is saturated once it has occurred in the passage as many times as it does in the template.
    """
    occurrences: dict[int, list[int]] = {
        bigram: [-1] * count for bigram, count in counts.items()
    }
    starts = []
    for position, bigram in zip(positions.tolist(), bigrams.tolist()):
        starts.append(occurrences[bigram][-counts[bigram]])
        occurrences[bigram].append(position)
    return np.array(starts)


def _find_best_passages(
    positions: np.ndarray,
    saturated_starts: np.ndarray,
    counts: Counter[int],
    min_dice: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and shared bigram counts of the best passage starting at each hit. Passages also end on hits."""
    template_size = counts.total()
    max_length = template_size * (2 - min_dice) / min_dice + _ROUNDING_TOLERANCE
    best_lengths, best_shared, shared = (
        np.zeros(len(positions), np.int64) for _ in range(3)
    )
    starts, step = np.arange(len(positions)), 0
    while len(starts):
        lengths = positions[starts + step] - positions[starts] + 1
        shared[starts] += saturated_starts[starts + step] < positions[starts]
        is_better = shared[starts] * (
            best_lengths[starts] + template_size
        ) > best_shared[starts] * (lengths + template_size)
        improved = starts[is_better]
        best_lengths[improved], best_shared[improved] = (
            lengths[is_better],
            shared[improved],
        )
        step += 1
        starts = starts[(lengths < max_length) & (starts + step < len(positions))]
    return best_lengths, best_shared

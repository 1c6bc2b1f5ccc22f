"""Licence notices and texts inside documents.

Overlapping windows of a document's word shingles are summarised by MinHash
and looked up, band by band, among the windows of known licences.  A match
in a band only proposes a licence; it counts when the passage really holds
enough of the licence's shingles.

Windows are as long as the greatest power of two that fits in the licence.
A passage that keeps at least 0.8 of a licence's shingles has a window of
that length that keeps 0.8 of the licence's own; their Jaccard similarity is
then 2/3 at least, and 16 bands of two values find it with a probability of
1 - (1 - (2/3)^2)^16, over 0.9999.  Windows start at every word.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagscope.llm.license_texts import LICENSE_TEXTS
from tagscope.llm.words import text_slices

SHINGLE = 5
BANDS = 16
ROWS = 2
#: Windows of a text summarised at a time.
PIECE = 1 << 15

_WORD = re.compile(r"[^\W_]+")
_ODD = np.random.RandomState(7).randint(1, 2**62, BANDS * ROWS, dtype=np.int64).astype(np.uint64) | np.uint64(1)


def shingles(text: str, numbers: dict[str, int]) -> np.ndarray:
    """Hashes of a text's word shingles, by position; a text of fewer words
    has none.  ``numbers`` remembers the hashes of words."""
    words = np.fromiter(map(numbers.__getitem__, _WORD.findall(text.lower())), dtype=np.uint64)
    n = len(words) - SHINGLE + 1
    found = np.zeros(max(n, 0), np.uint64)
    for k in range(SHINGLE if n > 0 else 0):
        found = found * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n]
    return found ^ (found >> np.uint64(29))


class WordHashes(dict):
    def __missing__(self, word: str) -> int:
        h = self[word] = xxhash.xxh64_intdigest(word)
        return h


def window_bands(found: np.ndarray, length: int) -> np.ndarray:
    """Band values of the windows of ``length`` shingles (a power of two) at
    every start: one row per band."""
    least = found[None, :] * _ODD[:, None]
    least ^= least >> np.uint64(32)
    width = 1
    while width < length:  # the minimum over twice the width
        least = np.minimum(least[:, :-width], least[:, width:])
        width *= 2
    pairs = least.reshape(BANDS, ROWS, -1)
    return pairs[:, 0] * np.uint64(0xC2B2AE3D27D4EB4F) + pairs[:, 1] + np.arange(BANDS, dtype=np.uint64)[:, None]


class LicenseIndex:
    """The bands of all licence windows, by window length."""

    def __init__(self, texts: dict[str, list[str]]) -> None:
        self.names: list[str] = []
        self.parts: list[np.ndarray] = []
        self.counts: list[Counter[int]] = []
        self.bands: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        for name, versions in texts.items():
            for text in versions:
                found = shingles(text, WordHashes())
                if not len(found):
                    raise ValueError(f"the text of {name} has fewer than {SHINGLE} words")
                length = 1 << (len(found).bit_length() - 1)
                for value in window_bands(found, length).ravel().tolist():
                    self.bands[length][value].add(len(self.parts))
                self.names.append(name)
                self.parts.append(np.unique(found))
                self.counts.append(Counter(found.tolist()))
        self.all = np.unique(np.concatenate(self.parts))
        self.values = {n: np.array(sorted(b), dtype=np.uint64) for n, b in self.bands.items()}

    def first_copy(self, part: int, found: np.ndarray, near: np.ndarray) -> np.ndarray:
        """The places in ``near`` before shingles occur more often than in the licence."""
        left = self.counts[part].copy()
        for i, value in enumerate(found[near].tolist()):
            left[value] -= 1
            if left[value] < 0:
                return near[:i]
        return near

    def proposed(self, found: np.ndarray) -> dict[int, np.ndarray]:
        """Per licence text the sorted starts of the windows that share a band
        with it.  Long texts are cut into pieces, which bounds the memory."""
        starts: dict[int, list[np.ndarray]] = defaultdict(list)
        for length, values in self.values.items():
            text = np.concatenate([found, np.repeat(found[-1:], max(length - len(found), 0))])
            for first in range(0, len(text) - length + 1, PIECE):
                windows = window_bands(text[first : first + PIECE + length - 1], length)
                band, start = np.nonzero(np.isin(windows, values))
                hits = windows[band, start]
                order = np.argsort(hits, kind="stable")
                each, cuts = np.unique(hits[order], return_index=True)
                for value, places in zip(each.tolist(), np.split(start[order] + first, cuts[1:])):
                    for part in self.bands[length][value]:
                        starts[part].append(places)
        return {part: np.unique(np.concatenate(places)) for part, places in starts.items()}

    def scan(self, found: np.ndarray, min_containment: float) -> list[tuple[str, float, int, int]]:
        """Licence, containment, first and last word of each passage."""
        # Equal minima imply a common shingle, so a text without any has no match.
        if not np.isin(found, self.all).any():
            return []
        matches = []
        for part, starts in self.proposed(found).items():
            own, end, i = self.parts[part], -1, 0
            at = np.flatnonzero(np.isin(found, own))
            reach = len(own) + SHINGLE

            def near_to(first: int, last: int) -> np.ndarray:
                """The places of the licence's shingles after ``first`` and before ``last``."""
                return at[np.searchsorted(at, first, "right") : np.searchsorted(at, last)]

            def share_of(places: np.ndarray) -> float:
                return len(np.unique(found[places])) / len(own) if len(places) >= min_containment * len(own) else 0.0

            while i < len(starts):
                start, step = int(starts[i]), len(own) // 4
                before = max(end, start - reach)
                if share_of(near_to(before, start + step + len(own) + reach)) < min_containment:
                    i = np.searchsorted(starts, start + step, "right")  # no passage at any of the next starts
                    continue
                i += 1
                near = near_to(before, start + len(own) + reach)
                share = share_of(near)
                if share >= min_containment:
                    # Copies in a row are passages of their own if each holds enough.
                    copy = self.first_copy(part, found, near)
                    shares = [share_of(x) for x in (copy, near_to(copy[-1], copy[-1] + len(own) + reach))]
                    if min(shares) >= min_containment:
                        near, share = copy, shares[0]
                    end = int(near[-1])
                    i = max(i, np.searchsorted(starts, end, "right"))  # the next start after the passage
                    matches.append((self.names[part], share, int(near[0]), end + SHINGLE - 1))
        return closest(matches)


def closest(matches: list[tuple[str, float, int, int]]) -> list[tuple[str, float, int, int]]:
    """The matches that overlap none of greater containment: wordings that
    differ in a version number resemble each other."""
    matches = sorted(matches, key=lambda m: m[2])
    firsts, longest = [m[2] for m in matches], max((m[3] - m[2] for m in matches), default=0)

    def is_closest(m: tuple[str, float, int, int]) -> bool:
        others = matches[bisect_left(firsts, m[2] - longest) : bisect_right(firsts, m[3])]
        return not any(o[1] > m[1] and o[3] >= m[2] for o in others)

    return [m for m in matches if is_closest(m)]


def scan_licenses(docs: DataFrame, texts: dict[str, list[str]] = LICENSE_TEXTS, min_containment: float = 0.8) -> DataFrame:
    """One row per passage: ``doc_id, license, containment, first_word,
    last_word``.

    Words are runs of letters and digits in any case, counted from 0.  Of
    overlapping passages only those with the greatest containment are
    reported.  NULL texts and texts of fewer than five words match nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LicenseIndex(texts)
        for ids, column in text_slices(batches):
            numbers, rows = WordHashes(), []
            for doc_id, text in zip(ids.to_pylist(), column):
                rows += [(doc_id, *m) for m in sorted(set(index.scan(shingles(text, numbers), min_containment)), key=lambda m: (m[2], m[0]))]
            yield from pa.Table.from_pandas(pd.DataFrame(rows, columns=layout.names), schema=layout, preserve_index=False).to_batches()

    layout = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("containment", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64())])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, license string, containment double, first_word long, last_word long")

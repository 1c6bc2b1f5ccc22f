"""Removal of long passages that occur more than once, byte by byte.

A byte goes when it lies in a string of ``length`` bytes that also starts
anywhere else in the corpus.  The search follows prefix-free parsing:

- A rolling hash triggers the ends of phrases: of every window of ``length``
  bytes, the trigger is where the hash is least.  Equal windows have their
  triggers at the same place, so they can only meet through equal phrases.
- All windows with one trigger share most of their bytes, the core.  A core
  that occurs once rules all its windows out.  This removes unrepeated text,
  the bulk of most corpora, by one count of hashes.
- Equal phrases with all their surroundings stand for each other.  One copy
  of each stays in the dictionary, however often the corpus repeats it.
- The windows of dictionary phrases with a common core are sorted: by what is
  left of the core in the phrase, then by what the parse continues with.
  These small suffix arrays, one per core, hold the parts of the corpus order
  in which neighbours can be equal.  Equal neighbours are repeats.

A core with very many phrases around it is split by more of their text until
its suffix arrays are small, so no task holds an unbounded group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagscope.llm.words import whole
from tagscope.session import stored

#: Bytes that the rolling hash covers.
TRIGGER = 8
#: Bytes parsed at once; small enough for the processor's cache.
PIECE = 1 << 16
#: Phrases that a suffix array covers at most.
LARGEST_GROUP = 1000


def _powers(base: int, n: int) -> np.ndarray:
    found = np.full(n, base % (1 << 64), np.uint64)
    found[0] = 1
    return np.multiply.accumulate(found)


def _sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` consecutive entries, from running minima of
    blocks in both directions."""
    n = len(x) - width + 1
    rows = np.full(-(-len(x) // width) * width, np.iinfo(x.dtype).max, x.dtype)
    rows[: len(x)] = x
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


class Parser:
    """Cuts texts into runs of window starts that share a core.

    A run has the columns ``start`` (its first window, in bytes of the text),
    ``count`` (windows), ``before`` (bytes from ``start`` to the core),
    ``core`` and ``phrase`` (hashes of the core, and of all bytes of the run
    and where the core lies in them)."""

    def __init__(self, length: int, seed: int = 5):
        if length < 4 * TRIGGER:
            raise ValueError(f"passages must have at least {4 * TRIGGER} bytes")
        self.length = length
        # Windows with one trigger are parted by which half of them it lies in; `spread` is how far their starts differ.
        self.half = (length - TRIGGER + 1) // 2
        self.spread = self.half - 1
        self.codes = np.random.default_rng(seed).integers(0, 1 << 64, (2, 256), np.uint64)
        base, n = 0x9E3779B97F4A7C15, PIECE + length + 1
        self.up, self.down = _powers(base, n), _powers(pow(base, -1, 1 << 64), n)

    def _piece(self, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Runs of one piece; windows may not cross the ``ends``."""
        n = len(text) - self.length + 1
        if n < 1:
            return np.zeros((5, 0), np.int64)
        hashes = np.ndarray(len(text) - TRIGGER + 1, "<u8", text.tobytes(), strides=(1,)) * np.uint64(0xD6E8FEB86659FD93)
        # The place in the low half makes the first of equal hashes the least.
        hashes = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
        trigger = (_sliding_minimum(hashes, 2 * self.half)[:n] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        side = trigger - np.arange(n) >= self.half
        key = 2 * trigger + side
        crossing = np.zeros(n + 1, np.int64)
        np.add.at(crossing, np.clip(ends - self.length + 1, 0, n), 1)
        np.add.at(crossing, np.clip(ends, 0, n), -1)
        key[np.cumsum(crossing[:-1]) > 0] = -1
        first = np.flatnonzero(np.diff(key, prepend=-2))
        count = np.diff(first, append=n)
        good = key[first] >= 0
        first, count = first[good], count[good]
        core = trigger[first] - side[first] * self.half  # also the last start that a run of this core can have
        sums = np.zeros((2, len(text) + 1), np.uint64)
        np.cumsum(self.codes[:, text] * self.up[: len(text)], axis=1, out=sums[:, 1:])

        def digest(row: int, start: np.ndarray, end: np.ndarray, salt: np.ndarray) -> np.ndarray:
            x = (sums[row, end] - sums[row, start]) * self.down[start] + salt.astype(np.uint64) * np.uint64(0xA0761D6478BD642F)
            x = (x ^ (x >> np.uint64(32))) * np.uint64(0xE7037ED1A0B428DB)
            return (x ^ (x >> np.uint64(29))).view(np.int64)

        before = core - first
        return np.stack([
            first, count, before,
            digest(0, core, core - self.spread + self.length, side[first]),
            digest(1, first, first + count - 1 + self.length, before * self.length + count),
        ])

    def runs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of the text and the columns above, for every run.  Where
        a text is cut depends on itself alone."""
        data, at = _bytes_of(texts)
        rows, found, i = [np.zeros(0, np.int64)], [np.zeros((5, 0), np.int64)], 0
        while i < len(texts):
            j = int(np.searchsorted(at, at[i] + PIECE, "right")) - 1
            if j > i:  # whole texts
                runs = self._piece(data[at[i] : at[j]], at[i + 1 : j + 1] - at[i])
                row = np.searchsorted(at, runs[0] + at[i], "right") - 1
                runs[0] += at[i] - at[row]
                rows.append(row)
                found.append(runs)
                i = j
                continue
            for start in range(0, int(at[i + 1] - at[i]), PIECE):  # a long text alone
                piece = data[at[i] + start : min(at[i + 1], at[i] + start + PIECE + self.length - 1)]
                runs = self._piece(piece, np.array([len(piece)]))
                runs[0] += start
                rows.append(np.full(runs.shape[1], i))
                found.append(runs)
            i += 1
        return np.concatenate(rows), np.concatenate(found, axis=1)


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column of texts, and where each text begins and ends."""
    binary = texts.cast(pa.large_binary())
    at = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset : binary.offset + len(binary) + 1]
    data = binary.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), at


def repeated_windows(members: list[tuple[int, int, bytes, bytes]]) -> list[list[int]]:
    """For phrases around one core, ``(before, count, left, right)``, which of
    their windows occur twice or more.

    ``left`` is what stands before the core, ``right`` what follows it.  All
    windows are sorted; equal ones are then neighbours."""
    order = sorted(
        (before - k, left[k:], right[: len(right) - (count - 1 - k)], m, k)
        for m, (before, count, left, right) in enumerate(members)
        for k in range(count)
    )
    found = [set() for _ in members]
    for a, b in pairwise(order):
        if a[:3] == b[:3]:
            found[a[3]].add(a[4])
            found[b[3]].add(b[4])
    return [sorted(x) for x in found]


_MEMBER = "key long, spread int, core long, phrase long, first int, before int, count int, left binary, right binary"
_FOUND = "core long, phrase long, first int, last int"


def _resolved(members: DataFrame) -> DataFrame:
    """Sorts each group of ``members`` (equal ``key``) and gives the windows
    that repeat as ranges: ``core, phrase, first, last``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for group in b.column(0).to_pylist():
                for m, windows in zip(group, repeated_windows([(m["before"], m["count"], m["left"], m["right"]) for m in group])):
                    cuts = [0, *(i for i in range(1, len(windows)) if windows[i] > windows[i - 1] + 1), len(windows)]
                    out += [(m["core"], m["phrase"], m["first"] + windows[i], m["first"] + windows[j - 1]) for i, j in pairwise(cuts) if j > i]
            columns = zip(*out) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))], ["core", "phrase", "first", "last"])

    member = F.struct("core", "phrase", "first", "before", "count", "left", "right")
    groups = members.groupBy("key").agg(F.collect_list(member).alias("m")).where(F.size("m") > 1)
    return groups.select("m").mapInArrow(run, _FOUND)


def _split(members: DataFrame) -> DataFrame:
    """Each member as up to two, whose windows share more text than before:
    one for windows that begin far before the core, one for the others.  The
    text that they now share is part of the key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for m in b.to_pylist():
                far = (m["spread"] + 1) // 2  # bytes before the core that windows of the first kind have at least
                more = m["spread"] - far + 1  # bytes after it that those of the second kind have at least
                n = min(max(m["before"] - far + 1, 0), m["count"])  # windows of the first kind
                left, right, end = m["left"], m["right"], m["before"] - m["count"] + 1
                key = m["key"].to_bytes(8, "little", signed=True)
                if n:
                    shared, rest = left[len(left) - far :], left[: len(left) - far]
                    after = m["spread"] - (m["before"] - n + 1)  # bytes after the core in the last of these windows
                    out.append(m | {"key": _key(key, b"l", shared), "spread": m["spread"] - far, "before": m["before"] - far, "count": n, "left": rest, "right": right[:after]})
                if n < m["count"]:
                    out.append(m | {"key": _key(key, b"r", right[:more]), "spread": far - 1, "first": m["first"] + n, "before": m["before"] - n, "count": m["count"] - n, "left": left[n:], "right": right[more:]})
            yield pa.RecordBatch.from_pylist(out, b.schema)

    return members.mapInArrow(run, _MEMBER)


def _key(*parts: bytes) -> int:
    return int.from_bytes(xxhash.xxh64_digest(b"".join(parts)), "little", signed=True)


def _repeats_around_cores(members: DataFrame, largest: int) -> DataFrame:
    """``core, phrase, first, last``: repeated windows of all members."""
    found = []
    while True:
        sizes = members.groupBy("key").count().where(F.col("count") > largest)
        large = stored(sizes.select("key"), "repeated_text")
        found.append(stored(_resolved(members.join(large, "key", "left_anti")), "repeated_text"))
        rest = members.join(large, "key", "left_semi")
        # Once a key covers whole windows, all members of its group are equal.
        found.append(stored(rest.where("spread = 0").select("core", "phrase", "first", F.col("first").alias("last")), "repeated_text"))
        members = stored(_split(rest.where("spread > 0")), "repeated_text")
        if members.isEmpty():
            break
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def repeated_spans(docs: DataFrame, length: int = 200, largest_group: int = LARGEST_GROUP) -> DataFrame:
    """``doc_id, mark, spans``: for every text with repeated passages, the byte
    ranges that they cover, as ``from, to, from, to, ...``.  ``mark`` is a hash
    of the text, which tells apart rows with one id."""
    parser = Parser(length)
    texts = docs.select("doc_id", F.hash("text").alias("mark"), whole("text").alias("text"))
    kind = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, mark int"
    columns = ["start", "count", "before", "core", "phrase"]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows, runs = parser.runs(b.column(2))
            rows = pa.array(rows)
            numbers = [pa.array(c.astype(np.int64 if name in ("core", "phrase") else np.int32)) for name, c in zip(columns, runs)]
            yield pa.RecordBatch.from_arrays([b.column(0).take(rows), b.column(1).take(rows), *numbers], ["doc_id", "mark", *columns])

    runs = stored(texts.mapInArrow(parse, f"{kind}, start int, count int, before int, core long, phrase long"), "repeated_text")
    again = runs.groupBy("core").count().where("count > 1").select("core")
    # A merge join whatever the size: the plan of a small corpus is that of a large one.
    runs = stored(runs.join(stored(again, "repeated_text").hint("merge"), "core"), "repeated_text")

    place = F.struct("doc_id", "mark", "start")
    phrases = stored(runs.groupBy("core", "phrase").agg(F.count("*").alias("n"), F.min(place).alias("at")), "repeated_text")
    known = phrases.where("n > 1").select("core", "phrase", F.lit(0).alias("first"), F.lit(length).alias("last"))
    shared = phrases.groupBy("core").count().where("count > 1").select("core")
    wanted = phrases.join(stored(shared, "repeated_text"), "core").select("at.*")
    wanted = stored(wanted.groupBy(F.col("doc_id").alias("_id"), F.col("mark").alias("_mark")).agg(F.collect_set("start").alias("starts")), "repeated_text")

    def dictionary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The chosen phrases with the text around their cores."""
        for b in batches:
            data, at = _bytes_of(b.column(0))
            rows, runs = parser.runs(b.column(0))
            starts = b.column(1)
            edges = starts.offsets.to_numpy()
            chosen = np.repeat(np.arange(len(starts)), np.diff(edges)) << 32 | starts.flatten().to_numpy()
            keep = np.isin(rows << 32 | runs[0], chosen)
            out = []
            for row, (start, count, before, core, phrase) in zip(rows[keep].tolist(), runs[:, keep].T.tolist()):
                first = int(at[row]) + start
                end = first + before - parser.spread + length  # of the core
                left, right = data[first : first + before].tobytes(), data[end : first + count - 1 + length].tobytes()
                out.append((core, parser.spread, core, phrase, 0, before, count, left, right))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 9, types)], [c.split()[0] for c in _MEMBER.split(", ")])

    chosen = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("mark") == F.col("_mark")))
    # Rows that repeat under one id hold the same phrases; one of them is enough.
    members = stored(chosen.select("text", "starts").mapInArrow(dictionary, _MEMBER), "repeated_text").dropDuplicates(["core", "phrase"])
    found = stored(known.unionByName(_repeats_around_cores(members, largest_group)), "repeated_text")

    spans = runs.join(found.hint("merge"), ["core", "phrase"]).select(
        "doc_id", "mark",
        F.struct((F.col("start") + F.col("first")).alias("from"), (F.col("start") + F.least("last", F.col("count") - 1) + length).alias("to")).alias("span"),
    )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            edges, ranges = b.column(2).offsets.to_numpy(), b.column(2).flatten()
            row = np.repeat(np.arange(b.num_rows), np.diff(edges)) << 32
            start, end = (row | ranges.field(i).to_numpy() for i in (0, 1))
            order = np.argsort(start)
            start, end = start[order], np.maximum.accumulate(end[order])
            first = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]])[: len(start)])
            last = np.append(first[1:], len(start))[: len(first)] - 1
            flat = np.stack([start[first], end[last]], axis=1).ravel()
            offsets = np.searchsorted(flat, np.arange(b.num_rows + 1) << 32)
            merged = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat & 0xFFFFFFFF, pa.int32()))
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), merged], ["doc_id", "mark", "spans"])

    by_text = spans.groupBy("doc_id", "mark").agg(F.collect_set("span").alias("spans"))
    return by_text.mapInArrow(merge, f"{kind}, spans array<int>")


def remove_repeats(docs: DataFrame, length: int = 200, largest_group: int = LARGEST_GROUP) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_bytes, n_removed, n_spans`` and
    ``kept``, the bytes that remain of the text in UTF-8.

    Each byte goes that lies in a string of ``length`` bytes which also starts
    anywhere else, in the same text or another; strings are judged on the
    input and never cross texts.  A cut may part the bytes of a character.  A
    NULL text is empty.  Rows repeated under one id are texts of their own,
    so long ones remove each other."""
    spans = stored(repeated_spans(docs, length, largest_group), "repeated_text")
    spans = spans.select(F.col("doc_id").alias("_id"), F.col("mark").alias("_mark"), "spans")
    texts = docs.select("doc_id", F.hash("text").alias("mark"), whole("text").alias("text"))
    marked = texts.join(spans, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("mark") == F.col("_mark")), "left").select("doc_id", "text", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            data, at = _bytes_of(b.column(1))
            sizes, removed, parts, kept = np.diff(at), [], [], []
            for start, size, spans in zip(at.tolist(), sizes.tolist(), b.column(2).to_pylist()):
                spans = spans or []
                edges = [0, *spans, size]
                kept.append(b"".join(data[start + i : start + j].tobytes() for i, j in zip(edges[::2], edges[1::2])))
                removed.append(size - len(kept[-1]))
                parts.append(len(spans) // 2)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(sizes), pa.array(removed, pa.int64()), pa.array(parts, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return marked.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")

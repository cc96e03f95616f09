"""Finding and removing benchmark text in training documents.

Every benchmark item is cut into windows of consecutive normalised words. The
windows are broadcast as a set of hashes and the word windows of each document
are looked up in it, comparing the words themselves where a hash is found.
Benchmarks too large for one broadcast are looked up in several passes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank import session
from reelrank.llm.texts import keyed, map_batches, utf8

WINDOW_WORDS = 10
#: Memory that one broadcast set of windows may take in a task, about, and what its parts take.
BROADCAST_BYTES = 128 << 20
BYTES_PER_WORD, BYTES_PER_NEW_WORD, BYTES_PER_ITEM = 16, 150, 100

#: Letters A-Z become a-z; ASCII characters other than letters and digits separate words.
_NORMAL = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()
_WORD = re.compile(rb"[^ ]+")


def words_of(text: bytes) -> list[bytes]:
    """The normalised words of a UTF-8 text: runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_NORMAL).split()


class WindowSet:
    """Benchmark windows as a sorted array of hashes, beside the items' words to compare with.

    Words are numbered, an item is a row of numbers, and a window is known by
    its hash and where it starts in that row.
    """

    def __init__(self, window_words: int):
        self.window_words = window_words
        self.numbers: dict[bytes, int] = {}
        self.items: list[str | None] = []
        self.rows: list[np.ndarray] = []
        self.words = 0

    def add(self, item: str | None, text: bytes) -> None:
        words = words_of(text)
        if words:
            self.items.append(item)
            self.rows.append(np.array([self.numbers.setdefault(w, len(self.numbers)) for w in words], np.int32))
            self.words += len(words)

    def size(self) -> int:
        """About how many bytes the finished set takes."""
        return BYTES_PER_WORD * self.words + BYTES_PER_NEW_WORD * len(self.numbers) + BYTES_PER_ITEM * len(self.items)

    def finish(self) -> "WindowSet":
        """Put the windows in order; nothing can be added afterwards."""
        lengths = np.array([len(row) for row in self.rows], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(lengths)])
        self.line = np.concatenate([*self.rows, np.zeros(0, np.int32)])
        self.rows, self.windows = [], {}
        own = np.minimum(lengths, self.window_words)
        # Where the windows of each place's item end, and how long they are.
        last, size = np.repeat(self.starts[1:] - own, lengths), np.repeat(own, lengths)
        for length in np.unique(own).tolist():
            places = np.flatnonzero((size == length) & (np.arange(len(self.line)) <= last)).astype(np.int32)
            hashes = window_hashes(self.line, length)[places]
            order = np.argsort(hashes, kind="stable")
            self.windows[length] = hashes[order], places[order]
        return self

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged spans ``[start, end)`` of the words inside known windows, and the items they come from."""
        found, items = [], set()
        line = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int32, len(words))
        unknown = np.concatenate([[0], np.cumsum(line < 0)])
        for length, (hashes, places) in self.windows.items():
            # Only words that all occur in the benchmark can be a window.
            at = np.flatnonzero(unknown[length:] == unknown[: max(0, len(unknown) - length)])
            if not len(at):
                continue
            own = window_hashes(line, length)[at]
            first = np.searchsorted(hashes, own)
            same = hashes[np.minimum(first, len(hashes) - 1)] == own
            checked: dict[bytes, bool] = {}
            for start, low, value in zip(at[same].tolist(), first[same].tolist(), own[same]):
                window = line[start : start + length]
                key = window.tobytes()
                if key not in checked:
                    some = places[low : np.searchsorted(hashes, value, side="right")]
                    some = some[(self.line[some[:, None] + np.arange(length)] == window).all(axis=1)]
                    items.update(self.items[i] for i in np.unique(np.searchsorted(self.starts, some, side="right") - 1))
                    checked[key] = len(some) > 0
                if checked[key]:
                    found.append((start, start + length))
        return merged(found), items - {None}


def window_hashes(line: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive numbers."""
    total = np.zeros(max(0, len(line) - length + 1), np.uint64)
    for i in range(length):
        total *= np.uint64(0x9E3779B97F4A7C15)
        total += line[i : i + len(total)].astype(np.uint64)
        total ^= total >> np.uint64(29)
    return total


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans that overlap or touch, joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _passes(
    benchmark: DataFrame, item_col: str, text_col: str, window_words: int
) -> Iterator[tuple[WindowSet, bool]]:
    """The benchmark in sets of about ``BROADCAST_BYTES`` at most, or one longer item, and whether it is the last.

    Items are streamed, so that the calling process holds few sets at a time.
    """
    rows = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).cast("string").alias("text"))
    windows = WindowSet(window_words)
    for item, text in rows.where("text is not null").toLocalIterator():
        if windows.size() > BROADCAST_BYTES:
            yield windows.finish(), False
            windows = WindowSet(window_words)
        windows.add(item, text.encode())
    yield windows.finish(), True


_HITS = "doc_id long, n_words long, spans array<struct<start:long, end:long>>, items array<string>"


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Benchmark passages in every document.

    A window is ``window_words`` consecutive words of an item; an item with
    fewer words is one window, an item without words none. Returns one row per
    row of ``docs``: ``doc_id``, ``n_words``, ``spans`` (word positions
    ``[start, end)`` that lie inside any occurrence of a window, merged) and
    ``items`` (the distinct items found, sorted as strings). Null and empty
    texts have no words. Items without a text are ignored, repeated ones count
    once. Passages of items without an id are in ``spans`` only.
    """
    found = keyed(docs, id_col, text_col).select(
        "doc_id", F.lit(0).cast("long").alias("n_words"), F.expr("cast(array() as array<struct<start:long, end:long>>)")
        .alias("spans"), F.expr("cast(array() as array<string>)").alias("items"), "text",
    )
    for windows, last in _passes(benchmark, item_col, item_text_col, window_words):
        shared = docs.sparkSession.sparkContext.broadcast(windows)
        found = map_batches(found, _scanner(shared, last), _HITS + ("" if last else ", text string"))
        if not last:
            found = session.scratch_table(found, "decontamination")
            shared.destroy()
    return found


def _scanner(shared, last: bool):
    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        earlier = zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist())
        for doc_id, text, (spans, items) in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text")), earlier):
            words = words_of(text)
            hit, owners = shared.value.hits(words)
            spans = merged(hit + [(s["start"], s["end"]) for s in spans])
            row = doc_id, len(words), [{"start": s, "end": e} for s, e in spans], sorted(owners.union(items))
            yield row if last else (*row, text.decode())

    return rows


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    spans_only: bool = False,
    window_words: int = WINDOW_WORDS,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``docs`` without benchmark passages, all columns kept.

    Drops each document that holds a benchmark window, or with ``spans_only``
    cuts out just the words inside windows (and what lies between them) and
    keeps the rest, again until no window is left. Other documents stay as
    they are, those without text too.
    """
    schema, at = docs.schema, docs.columns.index(text_col)
    for windows, last in _passes(benchmark, item_col, item_text_col, window_words):
        shared = docs.sparkSession.sparkContext.broadcast(windows)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = utf8(batch.column(at))
                hit = [bool(shared.value.hits(words_of(t))[0]) for t in texts]
                if spans_only and any(hit):
                    cut = [without_spans(t, shared.value).decode() if h else t for t, h in zip(texts, hit)]
                    kept = pa.array([None if v is None and not h else t if h else v for v, t, h in zip(
                        batch.column(at).to_pylist(), cut, hit)], batch.schema.field(at).type)
                    yield batch.set_column(at, batch.schema.field(at), kept)
                else:
                    yield batch.filter(pa.array([not h for h in hit], pa.bool_()))

        docs = docs.mapInArrow(clean, schema)
        if not last:
            docs = session.scratch_table(docs, "decontamination")
            shared.destroy()
    return docs


def without_spans(text: bytes, windows: WindowSet) -> bytes:
    """``text`` without the passages of ``windows``; normalising keeps every byte's place."""
    while True:
        words = list(_WORD.finditer(text.translate(_NORMAL)))
        spans, _ = windows.hits([w[0] for w in words])
        if not spans:
            return text
        for start, end in reversed(spans):
            text = text[: words[start].start()] + text[words[end - 1].end() :]


def hit_report(hits: DataFrame) -> DataFrame:
    """Per document, how many of its words are benchmark text and a digest of the items they come from.

    Returns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``;
    the digest is taken over the sorted item ids, joined by commas.
    """
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return hits.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )

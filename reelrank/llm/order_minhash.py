"""Document fingerprints by order MinHash.

A text is taken as the set of its k-mers, each with a number that tells
repeated ones apart. Every hash function picks the few smallest of them, puts
these back in the order of the text, and hashes the tuple to one digit group of
the fingerprint. Two texts share a group only if the same k-mers win and stand in
the same order, so likeness falls with edit distance, moved passages included.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.texts import id_bounds, keyed, map_batches, to_arrow, utf8

#: Characters of a k-mer (a power of two), k-mers of a tuple, and tuples of a fingerprint.
KMER, TUPLE, GROUPS = 8, 2, 64
#: Hex digits of one tuple's hash.
DIGITS = 4
SEED = 42

#: Documents one task compares with their successors, about.
PART_DOCS = 8192

_BLOCK = 1 << 15


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_FACTORS = np.random.default_rng(SEED).integers(0, 1 << 31, GROUPS, np.uint32) * np.uint32(2) + np.uint32(1)


def fingerprint(text: str) -> np.ndarray:
    """One 16-bit number for each of ``GROUPS`` hash functions; equal texts have equal ones.

    A text shorter than a k-mer counts as one k-mer, an empty one has none.
    """
    hashes = _numbered_kmers(text)
    if not len(hashes):
        return np.zeros(GROUPS, np.uint16)
    group, place = _smallest(hashes.astype(np.uint32), min(TUPLE, len(hashes)))
    rows = np.lexsort([place, group])  # each group's winners in the order of the text
    tuples = np.zeros(GROUPS, np.uint64)
    for column in hashes[place[rows]].reshape(GROUPS, -1).T:
        tuples = _mix(tuples * np.uint64(3) + column)
    return (tuples >> np.uint64(64 - 4 * DIGITS)).astype(np.uint16)


def _numbered_kmers(text: str) -> np.ndarray:
    """A hash for each k-mer and its occurrence number, in the order of the text."""
    hashes = _mix(np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1))
    width = 1
    while width < KMER and len(hashes) > width:
        hashes = hashes[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + hashes[width:]
        width *= 2
    if len(hashes) < 2:
        return _mix(hashes)
    # Sorting by hash, then place, in one number brings equal k-mers together in order.
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = np.sort((_mix(hashes) & ~low) | np.arange(len(hashes), dtype=np.uint64))
    place = (order & low).astype(np.int64)
    first = np.ones(len(order), bool)
    first[1:] = (order[1:] ^ order[:-1]) > low
    row = np.arange(len(order))
    number = np.empty(len(order), np.uint64)
    number[place] = row - np.maximum.accumulate(np.where(first, row, 0))
    return _mix(hashes + number * np.uint64(0xD6E8FEB86659FD93))


def _smallest(hashes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Group and place of the ``count`` smallest hashes under each function.

    Only hashes below a bound that leaves about a dozen are compared; if it
    leaves too few in some group, it is raised.
    """
    bound = 12 / len(hashes)
    while True:
        most = np.uint32(min(1.0, bound) * 0xFFFFFFFF)
        groups, places, values = [], [], []
        for start in range(0, len(hashes), _BLOCK):
            product = _FACTORS[:, None] * hashes[None, start : start + _BLOCK]
            found = np.flatnonzero(product <= most)
            group, place = np.divmod(found, product.shape[1])
            groups.append(group)
            places.append(place + start)
            values.append(product.ravel()[found])
        group, place = np.concatenate(groups), np.concatenate(places)
        if np.bincount(group, minlength=GROUPS).min() >= count:
            break
        bound *= 4
    rows = np.lexsort([place, np.concatenate(values), group])
    first = np.searchsorted(group[rows], np.arange(GROUPS))
    kept = rows[(first[:, None] + np.arange(count)).ravel()]
    return group[kept], place[kept]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal groups of two fingerprints, 0 to 1."""
    return float(np.mean(a == b))


def as_hex(groups: np.ndarray) -> str:
    return groups.astype(">u2").tobytes().hex()


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` of every row of ``docs``; a null text counts as empty."""

    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
            yield doc, as_hex(fingerprint(text.decode()))

    return map_batches(keyed(docs, id_col, text_col), rows, "doc_id long, fingerprint string")


_PROBE = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
    " near_edited double, near_next double"
)


def half_replaced(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How fingerprints react when half of a text is replaced.

    The last half of each text (rounded down) gives way to as many characters
    from the start of the next document in ascending id order, or to all it
    has; after the last document comes the first. Returns for every row the
    length, the edited text's digest, both fingerprints, and the likeness of
    the text's own to the edited one and to the next document's. Null texts
    count as empty, rows without an id come first, and rows with one id are
    ordered by text.

    Texts are shuffled once, by ranges of the id. The first document of each
    range also goes to the range before it.
    """
    docs = keyed(docs, id_col, text_col).select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("key"), "doc_id", "text")
    bounds = id_bounds(docs, "key", PART_DOCS)
    part_of = lambda keys: np.searchsorted(bounds, keys).astype(np.int32)
    lowest = docs.select("key").mapInArrow(_lowest(part_of), "part int, key long").groupBy("part").agg(F.min("key").alias("key"))
    heads = sorted((r.part, r.key) for r in lowest.collect())  # a row for each range
    before = {key: heads[i - 1][0] for i, (_, key) in enumerate(heads)}

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, goes_to = np.array(sorted(before), np.int64), np.array([before[k] for k in sorted(before)], np.int32)
        for batch in batches:
            keys = batch.column(0).to_numpy()
            guests = np.flatnonzero(np.isin(keys, first))
            for rows, parts, guest in (
                (batch, part_of(keys), False),
                (batch.take(pa.array(guests)), goes_to[np.searchsorted(first, keys[guests])], True),
            ):
                columns = [pa.array(parts), pa.array(np.full(len(parts), guest)), rows.column(1), rows.column(2)]
                yield pa.record_batch(columns, names=["part", "guest", "doc_id", "text"])

    routed = docs.mapInArrow(route, "part int, guest boolean, doc_id long, text string")
    ordered = routed.repartitionById(len(bounds) + 1, F.col("part")).sortWithinPartitions(
        "guest", F.col("doc_id").asc_nulls_first(), "text"
    )
    schema = to_arrow(_PROBE)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, done = None, False
        for batch in batches:
            rows = []
            for guest, doc, text in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), utf8(batch.column(3))):
                if done:
                    break
                text = text.decode()
                own = fingerprint(text)
                if last:
                    rows.append(_compared(*last, text, own))
                last, done = (doc, text, own), guest
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    return ordered.mapInArrow(compare, _PROBE)


def _lowest(part_of):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, int] = {}
        for batch in batches:
            keys = batch.column(0).to_numpy()
            parts = part_of(keys)
            for part in np.unique(parts).tolist():
                found[part] = min(int(keys[parts == part].min()), found.get(part, 1 << 63))
        yield pa.record_batch([pa.array(list(found), pa.int32()), pa.array(list(found.values()), pa.int64())], names=["part", "key"])

    return run


def _compared(doc: int | None, text: str, own: np.ndarray, following: str, next_one: np.ndarray) -> dict:
    half = len(text) // 2
    edited = text[: len(text) - half] + following[:half]
    changed = fingerprint(edited)
    return {
        "doc_id": doc, "n_chars": len(text), "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
        "fingerprint": as_hex(own), "edited_fingerprint": as_hex(changed),
        "near_edited": likeness(own, changed), "near_next": likeness(own, next_one),
    }

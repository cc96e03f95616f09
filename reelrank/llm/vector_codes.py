"""Compressing vectors to short codes by product quantisation.

Vectors become integers and are cut into parts. For each part, a small
codebook is learned by rounds of assigning every part to its nearest entry and
moving the entries to the middle of their parts. A vector's code lists the
entries nearest to its parts.

The nearest entry is found through a geometric near-neighbour access tree over
the entries: a few of them are split points, the others belong to the closest
split point, and for every group the range of its distances to every split
point is kept. By the triangle inequality a group whose whole range is further
from the distance of the vector than the best entry so far can hold neither a
closer one nor a tie, and is passed over. Ranges are widened a little against
rounding; which entry is nearest is decided on exact integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank import session
from reelrank.llm.texts import map_batches, to_arrow

#: Integer steps for 1.0, parts of a vector, entries of a part's codebook, and rounds of learning.
SCALE, PARTS, ENTRIES, ROUNDS = 4096, 8, 16, 6
#: Groups of a tree's node, and how few entries are compared one by one.
ARITY, LEAF = 4, 3
#: Squared distances of parts stay below this, so that float64 holds them exactly.
_EXACT = 1 << 53
#: How much ranges are widened, as a share of the distances compared; far more than rounding takes.
_SLACK = 1e-9


class EntryTree:
    """A tree over some of the ``points``, to find the nearest one for many queries at a time."""

    def __init__(self, points: np.ndarray, members: np.ndarray | None = None):
        members = np.arange(len(points)) if members is None else members
        self.points, self.groups = points, []
        if len(members) <= max(LEAF, ARITY):
            self.splits = members
            return
        self.splits = _far_apart(points, members)
        rest = np.setdiff1d(members, self.splits)
        far = np.sqrt(_squared(points[rest], points[self.splits]))
        owner = far.argmin(axis=1)
        for group in np.unique(owner):
            ranges = far[owner == group]
            self.groups.append((ranges.min(axis=0), ranges.max(axis=0), EntryTree(points, rest[owner == group])))

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each query's closest point, the first of equally close ones, and its squared distance."""
        found, best = np.full(len(queries), len(self.points)), np.full(len(queries), np.inf)
        self._improve(queries, np.arange(len(queries)), found, best)
        return found, best

    def _improve(self, queries: np.ndarray, rows: np.ndarray, found: np.ndarray, best: np.ndarray) -> None:
        far = _squared(queries[rows], self.points[self.splits])
        for split, distance in zip(self.splits, far.T):
            better = (distance < best[rows]) | (distance == best[rows]) & (split < found[rows])
            found[rows[better]], best[rows[better]] = split, distance[better]
        far = np.sqrt(far)
        for low, high, group in self.groups:
            reach = np.sqrt(best[rows])[:, None] + _SLACK * (far + high)
            near = ((far - reach <= high) & (far + reach >= low)).all(axis=1)
            if near.any():
                group._improve(queries, rows[near], found, best)


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all rows of ``b``; exact for integers within bounds."""
    return np.einsum("ij,ij->i", a, a)[:, None] - 2 * (a @ b.T) + np.einsum("ij,ij->i", b, b)


def _far_apart(points: np.ndarray, members: np.ndarray) -> np.ndarray:
    """``ARITY`` members, each the furthest from those before."""
    chosen = [0]
    nearest = _squared(points[members], points[members[:1]])[:, 0]
    while len(chosen) < ARITY:
        nearest[chosen] = -1
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _squared(points[members], points[members[chosen[-1:]]])[:, 0])
    return members[chosen]


def integer_vectors(
    vectors: DataFrame, scale: int = SCALE, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """``vec_id, label, size, part`` of every whole vector, ``part`` being its components times ``scale``, rounded down.

    Vectors that are null or hold a null, an infinite or an undefined component are left out.
    """
    session.share_code(vectors.sparkSession)
    kept = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    whole = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return kept.where(F.col("vector").isNotNull() & whole).select(
        "vec_id", "label", F.transform("vector", lambda x: F.floor(x * scale)).alias("values")
    )


def _matrix(column: pa.Array, parts: int) -> np.ndarray:
    """A list column as parts x rows x components."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(len(column), parts, -1).transpose(1, 0, 2)


def learn_codebooks(
    integers: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> np.ndarray:
    """Codebooks for ``integers`` as from ``integer_vectors``: parts x entries x components, all whole numbers.

    They start as the parts of the vectors with the lowest ids. Each round
    moves every entry to the mean of the parts nearest to it, rounded down;
    entries without any stay. Tasks send one sum for each component of an
    entry, however many vectors they read.
    """
    length, longest, largest = integers.agg(
        F.min(F.size("values")), F.max(F.size("values")), F.max(F.greatest(F.array_max("values"), -F.array_min("values")))
    ).first()
    if length is None:
        return np.zeros((parts, 0, 0))
    if length != longest or length % parts:
        raise ValueError(f"vectors of {length} to {longest} components can't be cut into {parts} equal parts")
    if largest and 4 * (length // parts) * (largest + 1) ** 2 >= _EXACT:
        raise ValueError(f"components of up to {largest} steps are too large for exact distances")
    first = integers.orderBy(F.asc_nulls_last("vec_id"), "values").select("values").limit(entries).collect()
    books = np.array([r["values"] for r in first], float).reshape(len(first), parts, length // parts).transpose(1, 0, 2)
    for _ in range(rounds):
        sums = _entry_sums(integers, books)
        used = sums[:, :, -1] > 0
        books[used] = np.floor_divide(sums[used][:, :-1], sums[used][:, -1:])
    return books


def _entry_sums(integers: DataFrame, books: np.ndarray) -> np.ndarray:
    """For each part and entry, the sums of the components nearest to it, and their number."""
    shape = (*books.shape[:2], books.shape[2] + 1)
    shared = integers.sparkSession.sparkContext.broadcast(books)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, total = [EntryTree(book) for book in shared.value], np.zeros(shape, np.int64)
        for batch in batches:
            for part, (tree, rows) in enumerate(zip(trees, _matrix(batch.column(0), shape[0]))):
                entry, _ = tree.nearest(rows)
                for column, values in enumerate([*rows.T, None]):
                    total[part, :, column] += np.bincount(entry, values, shape[1]).astype(np.int64)
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "total"])

    found = integers.select("values").mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    sums = np.zeros(shape, np.int64)
    found = found.toArrow()
    sums.ravel()[found["place"].to_numpy()] = found["total"].to_numpy()
    return sums


def encode(integers: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id, label, code, error``: the nearest entry of each part, two hex digits each, and the squared distances' sum."""
    shared = integers.sparkSession.sparkContext.broadcast(books)
    schema = f"vec_id long, label {integers.schema['label'].dataType.simpleString()}, code string, error long"
    out = to_arrow(schema)

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        books = shared.value
        codes, error = np.zeros((len(batch), len(books)), np.uint8), np.zeros(len(batch))
        for part, (book, values) in enumerate(zip(books, _matrix(batch.column(2), len(books)))):
            codes[:, part], distance = EntryTree(book).nearest(values)
            error += distance
        columns = [*batch.columns[:2], pa.array([c.tobytes().hex() for c in codes]), pa.array(error.astype(np.int64))]
        return pa.record_batch(columns, schema=out)

    return map_batches(integers.select("vec_id", "label", "values"), rows, schema)


def decode(codes: DataFrame, books: np.ndarray, scale: int = SCALE) -> DataFrame:
    """``vec_id, vector``: the vectors that the codes stand for."""
    shared = codes.sparkSession.sparkContext.broadcast(books)

    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        books = shared.value
        for vec_id, code in zip(*(column.to_pylist() for column in batch.columns)):
            entries = list(bytes.fromhex(code))
            yield vec_id, (books[range(len(books)), entries].ravel() / scale).tolist()

    return map_batches(codes.select("vec_id", "code"), rows, "vec_id long, vector array<double>")


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.astype(np.int64).ravel().tolist())).encode()).hexdigest()


def compressed(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """Codes of all ``vectors`` with codebooks learned from them.

    Returns ``vec_id, code, error`` (how far off the code is, squared),
    ``label_error`` (the errors of all vectors with the same label, those
    without one together) and ``codebooks_sha256``. Vectors that are null or
    hold a null, infinite or undefined component have no row; repeated rows
    count as often as they occur. Vectors without an id come last in the choice
    of those that codebooks start from.
    """
    integers = session.scratch_table(integer_vectors(vectors, scale, id_col, vector_col, label_col), "vector_codes")
    books = learn_codebooks(integers, parts, entries, rounds)
    codes = session.scratch_table(encode(integers, books), "vector_codes")
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256")
    )

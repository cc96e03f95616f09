"""Ranked lexical search: the best documents for each of many queries, by blocked matrix products.

A document's score for a query is the sum, over the query's distinct terms, of
the term's weight times its impact in the document. Queries that share a tile
have few terms between them, so their weights form a small dense matrix over
just those terms, and the documents' impacts another one; one product scores a
block of documents for all queries of the tile.

Weights and impacts are integers. Products are taken in float64, and a tile
has so few terms that no partial sum reaches 2^53: every score is exact, and
equal scores are really equal. Each task keeps its best documents per query,
ties included, and Spark ranks what the tasks kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank import session
from reelrank.llm.decontamination import words_of
from reelrank.llm.texts import keyed, to_arrow, utf8

#: Documents listed for each query.
TOP = 50
#: Query text looked up in one pass over the documents, in bytes; more takes further passes.
PASS_BYTES = 4 << 20
#: Terms and queries of a tile, and the documents multiplied with it at once.
TILE_TERMS, TILE_ITEMS, TILE_DOCS = 2048, 256, 1024

#: An impact is below 10^6 and a weight below 1000 * ln(2^65), so a tile's sums stay below 2^53.
_HIGHEST_IMPACT, _HIGHEST_WEIGHT = 10**6, 1000 * 65
assert TILE_TERMS * _HIGHEST_IMPACT * _HIGHEST_WEIGHT < 1 << 53
#: Stands for a missing document id, so that it comes last among equal scores.
_NO_ID = (1 << 63) - 1


def weight(documents: int, holding: int) -> int:
    """A term's weight, if ``holding`` of all ``documents`` hold it."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """How much occurring ``counts`` times matters in documents of these length norms."""
    return 1_000_000_000 * counts // (1000 * counts + 20 * norms)


@dataclass
class Queries:
    """Queries of one pass: their ids, the place of every term, and each one's terms as places."""

    ids: list
    places: dict[bytes, int]
    terms: list[np.ndarray]


def _passes(items: DataFrame) -> Iterator[Queries]:
    """The queries in sets of at most ``PASS_BYTES`` of text, or one longer query; the calling process holds one set."""
    block, held = Queries([], {}, []), 0
    for item, text in items.toLocalIterator():
        data = text.encode()
        if block.ids and held + len(data) > PASS_BYTES:
            yield block
            block, held = Queries([], {}, []), 0
        terms = {block.places.setdefault(w, len(block.places)) for w in words_of(data)}
        if terms:
            block.ids.append(item)
            block.terms.append(np.array(sorted(terms), np.int64))
            held += len(data)
    if block.ids:
        yield block


@dataclass
class Tile:
    """Queries ``first`` to ``last`` (not included) and their terms, cut so that each cut fits a dense matrix."""

    first: int
    last: int
    cuts: list[np.ndarray]


def tiles(terms: list[np.ndarray]) -> list[Tile]:
    """Neighbouring queries together, as long as they fit; a query with very many terms gets several cuts."""
    found, first = [], 0
    while first < len(terms):
        last, own = first + 1, set(terms[first].tolist())
        while last < len(terms) and last - first < TILE_ITEMS and len(own.union(terms[last].tolist())) <= TILE_TERMS:
            own.update(terms[last].tolist())
            last += 1
        every = np.array(sorted(own), np.int64)
        found.append(Tile(first, last, [every[i : i + TILE_TERMS] for i in range(0, len(every), TILE_TERMS)]))
        first = last
    return found


class Best:
    """The best documents seen so far for every query, with all that tie up to the last place decided by id."""

    def __init__(self, items: int, top: int):
        self.top, self.floor = top, np.ones(items, np.int64)
        self.rows, self.held, self.limit = [np.zeros((3, 0), np.int64)], 0, 1 << 17

    def add(self, first: int, scores: np.ndarray, docs: np.ndarray) -> None:
        """``scores`` has a row for each document and a column for each query from ``first`` on."""
        row, item = np.nonzero(scores >= self.floor[first : first + scores.shape[1]])
        self.rows.append(np.stack([item + first, -scores[row, item], docs[row]]))
        self.held += len(row)
        if self.held > self.limit:
            self.limit = max(self.limit, 2 * self.kept().shape[1])

    def kept(self) -> np.ndarray:
        """Query, score below zero and document of the best ones, in order."""
        rows = np.concatenate(self.rows, axis=1)
        rows = rows[:, np.lexsort(rows[::-1])]
        start = np.searchsorted(rows[0], np.arange(len(self.floor)))
        place = np.arange(rows.shape[1]) - start[rows[0]]
        last = place == self.top - 1
        self.floor[rows[0, last]] = -rows[1, last]
        rows = rows[:, place < self.top]
        self.rows, self.held = [rows], rows.shape[1]
        return rows


def best_documents(
    docs: DataFrame,
    items: DataFrame,
    top: int = TOP,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The ``top`` best documents for every query in ``items``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, A-Z taken
    as a-z. Returns ``item_id, rank, doc_id, score``: ranks from 1 on by
    score, then by id, of documents that share a term with the query; fewer
    if there are fewer. Null and empty texts have no terms: such documents are
    never found, such queries find nothing. Each row of ``docs`` counts as a
    document, so repeated ones stand next to each other; documents without an
    id come last among equals. Repeated rows of ``items`` count once; an id
    with several texts has a ranking for each.

    Every pass reads all documents for as many queries as ``PASS_BYTES`` hold.
    """
    spark, texts = docs.sparkSession, keyed(docs, id_col, text_col)
    asked = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).cast("string").alias("text"))
    found = []
    for queries in _passes(asked.where("text is not null").distinct()):
        counts = session.scratch_table(term_counts(texts, queries.places), "ranked_search")
        names = spark.createDataFrame(list(enumerate(queries.ids)), f"item int, item_id {asked.schema['item_id'].dataType.simpleString()}")
        ranked = _ranked(_scored(counts, queries, top), top).join(F.broadcast(names), "item")
        found.append(ranked.select("item_id", "rank", F.when(F.col("doc_id") < _NO_ID, F.col("doc_id")).alias("doc_id"), "score"))
    if not found:
        none = F.lit(None)
        return asked.limit(0).select(
            "item_id", none.cast("int").alias("rank"), none.cast("long").alias("doc_id"), none.cast("long").alias("score")
        )
    return reduce(DataFrame.union, found)


def term_counts(texts: DataFrame, places: dict[bytes, int]) -> DataFrame:
    """Per document: its number of terms, and those with a place, as arrays of places and counts."""
    shared, schema = texts.sparkSession.sparkContext.broadcast(places), "doc_id long, n long, terms binary, counts binary"
    out = to_arrow(schema)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in utf8(batch.column(1)):
                words = words_of(text)
                at = np.fromiter(map(shared.value.get, words, repeat(-1)), np.int32, len(words))
                own, times = np.unique(at[at >= 0], return_counts=True)
                lengths.append(len(words))
                terms.append(own.tobytes())
                counts.append(times.astype(np.uint32).tobytes())
            yield pa.record_batch([batch.column(0), pa.array(lengths, pa.int64()), pa.array(terms), pa.array(counts)], schema=out)

    return texts.mapInArrow(count, schema)


def _documents_holding(counts: DataFrame, size: int) -> np.ndarray:
    """How many documents hold the term at each place."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), minlength=size)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], names=["term", "docs"])

    found = counts.select("terms").mapInArrow(add, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    holding = np.zeros(size, np.int64)
    holding[found["term"].to_numpy()] = found["docs"].to_numpy()
    return holding


def _scored(counts: DataFrame, queries: Queries, top: int) -> DataFrame:
    """``item, doc_id, score``: each task's best documents."""
    documents, words = counts.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = _documents_holding(counts, len(queries.places))
    weights = np.array([weight(documents, h) for h in holding.tolist()], float)
    shared = counts.sparkSession.sparkContext.broadcast((weights, queries.terms, tiles(queries.terms)))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, terms, parts = shared.value
        best = Best(len(terms), top)
        for batch in batches:
            for start in range(0, len(batch), TILE_DOCS):
                block = batch.slice(start, TILE_DOCS)
                norms = np.array([50 + 50 * n * documents // words if words else 50 for n in block.column("n").to_pylist()])
                held = block.column("terms").to_pylist()
                row = np.repeat(np.arange(len(block)), [len(h) // 4 for h in held])
                place = np.frombuffer(b"".join(held), np.int32)
                times = np.frombuffer(b"".join(block.column("counts").to_pylist()), np.uint32).astype(np.int64)
                impact = impacts(times, norms[row]).astype(float)
                docs = block.column("doc_id").fill_null(_NO_ID).to_numpy()
                for tile in parts:
                    best.add(tile.first, _tile_scores(tile, terms, weights, len(block), row, place, impact), docs)
        items, scores, docs = best.kept()
        yield pa.record_batch([pa.array(items.astype(np.int32)), pa.array(docs), pa.array(-scores)], names=["item", "doc_id", "score"])

    return counts.mapInArrow(score, "item int, doc_id long, score long")


def _tile_scores(
    tile: Tile, terms: list[np.ndarray], weights: np.ndarray, docs: int, row: np.ndarray, place: np.ndarray, impact: np.ndarray
) -> np.ndarray:
    """Scores of a block of documents (rows) for the queries of a tile (columns)."""
    total = np.zeros((docs, tile.last - tile.first), np.int64)
    column = np.full(len(weights), -1)
    for cut in tile.cuts:
        column[cut] = np.arange(len(cut))
        asked = np.zeros((len(cut), tile.last - tile.first))
        for item in range(tile.first, tile.last):
            own = terms[item][column[terms[item]] >= 0]
            asked[column[own], item - tile.first] = weights[own]
        at = column[place]
        impacts = np.zeros((docs, len(cut)))
        impacts[row[at >= 0], at[at >= 0]] = impact[at >= 0]
        total += (impacts @ asked).astype(np.int64)
        column[cut] = -1
    return total


def _ranked(scored: DataFrame, top: int) -> DataFrame:
    """The best of what the tasks kept: of some tasks together first, so that no task gets all of a query's rows."""
    order = F.desc("score"), F.asc("doc_id")
    some = Window.partitionBy("item", "slice").orderBy(*order)
    found = scored.withColumn("slice", F.pmod(F.spark_partition_id(), F.lit(64))).withColumn("place", F.row_number().over(some))
    ranked = found.where(F.col("place") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select("item", "rank", "doc_id", "score")

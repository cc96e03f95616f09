"""Document quality by hierarchical empirical Bayes.

A classifier turns each text into evidence: how much likelier it is among good
documents than among bad ones. Where a document comes from says something too,
so its site and the path within the site get a rate of good documents each.
A site with few documents is drawn towards the rate of all, a path towards its
site, as strongly as the differences between sites, or paths, are small. The
rate of its path is then a document's prior, and the evidence updates it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank import session
from reelrank.llm import logistic
from reelrank.llm.texts import keyed, map_batches, utf8

#: Labelled documents of each class the classifier is fitted on, about, and
#: the words it looks for beside the form of a text.
SAMPLE_DOCS, WORDS = 2500, 400
#: Documents less likely to be good than this are rejected.
LEAST = 0.5
#: The strongest evidence a text alone can give, in log odds.
MOST_EVIDENCE = 12.0
SEED = 42

_LETTERS = bytes(c if c >= 0x80 or chr(c).isalpha() else 0x20 for c in range(256)).lower()
#: Character classes: capitals, small letters, digits, line breaks, other space, sentence marks, other ASCII, the rest.
_CLASSES = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b"\n\r", b" \t\x0b\x0c", b".,;:'\"?-()",
]


def _class_of() -> np.ndarray:
    classes = np.full(256, 6)
    classes[128:] = 7
    for i, members in enumerate(_CLASSES):
        classes[list(members)] = i
    return np.eye(8)[classes]


_CLASS_OF = _class_of()


def form(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Measures of a text's form (shares of character classes, repetition, word length), and hashes of its distinct words."""
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASS_OF / max(1, len(text))
    raw, words = text.split(), text.translate(_LETTERS).split()
    distinct, count = set(words), max(1, len(words))
    repeats = sum(map(bytes.__eq__, raw, raw[1:])) / max(1, len(raw))
    length = np.log1p(len(raw))
    spread = len(distinct) / count
    more = [repeats, length, spread, spread * length, len(b"".join(words)) / count / 10, len(words) / max(1, len(raw)), spread**2]
    return np.concatenate([np.sqrt(shares), shares, more]), np.fromiter(map(zlib.crc32, distinct), np.uint32, len(distinct))


@dataclass
class Evidence:
    """A fitted text classifier: log odds of a good text under even odds beforehand."""

    words: np.ndarray
    middle: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    offset: float

    def of(self, text: bytes) -> float:
        if not text.split():
            return 0.0
        measures, words = form(text)
        found = np.isin(self.words, words)
        odds = (measures - self.middle) / self.spread @ self.weights[: len(measures)] + found @ self.weights[len(measures) :]
        return float(np.clip(odds + self.offset, -MOST_EVIDENCE, MOST_EVIDENCE))


def learn(docs: DataFrame, labels: DataFrame, good: Column, id_col: str = "doc_id", text_col: str = "text") -> Evidence:
    """Fit the classifier on about ``SAMPLE_DOCS`` labelled documents of each class, chosen by their id's hash.

    ``good`` is a boolean expression over ``labels``; rows where it is null,
    and documents without words, teach nothing. With one class only, no text
    gives any evidence.
    """
    marks = labels.select(F.col(id_col).alias("of"), good.alias("good")).where("good is not null").groupBy("of").agg(F.min("good").alias("good"))
    sizes = {r.good: r["count"] for r in marks.groupBy("good").count().collect()}
    share = F.when(F.col("good"), SAMPLE_DOCS / max(1, sizes.get(True, 0))).otherwise(SAMPLE_DOCS / max(1, sizes.get(False, 0)))
    picked = marks.where(F.pmod(F.xxhash64("of", F.lit(SEED)), F.lit(1 << 30)) < share * (1 << 30))
    sample = keyed(docs, id_col, text_col).join(F.broadcast(picked), F.col("doc_id") == F.col("of")).select("text", "good")

    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for text, mark in zip(utf8(batch.column(0)), batch.column(1).to_pylist()):
            if text.split():
                measures, words = form(text)
                yield mark, measures.tobytes(), np.sort(words).tobytes()

    found = map_batches(sample, rows, "good boolean, measures binary, words binary").toArrow()
    found = found.sort_by([("measures", "ascending"), ("words", "ascending"), ("good", "ascending")])
    y = np.array(found["good"].to_pylist(), np.float32)
    if len(set(y.tolist())) < 2:
        size = len(form(b"")[0])
        return Evidence(np.zeros(0, np.uint32), np.zeros(size), np.ones(size), np.zeros(size), 0.0)
    x = np.array([np.frombuffer(m) for m in found["measures"].to_pylist()])
    seen = [np.frombuffer(w, np.uint32) for w in found["words"].to_pylist()]
    words = _telling_words(seen, y)
    middle, spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    inputs = np.hstack([(x - middle) / spread, np.array([np.isin(words, s) for s in seen])]).astype(np.float32)
    # Equal weight for both classes, whatever the sample holds of each.
    small = min((y == 1).sum(), (y == 0).sum())
    rare = np.flatnonzero(y == (1.0 if (y == 1).sum() == small else 0.0))
    again = np.concatenate([np.arange(len(y)), np.resize(rare, len(y) - 2 * small)])
    weights, offset = logistic.fit(inputs[again], y[again, None], penalty=1e-4, epochs=40)
    return Evidence(words, middle, spread, weights[:, 0].astype(float), float(offset[0]))


def _telling_words(seen: list[np.ndarray], y: np.ndarray) -> np.ndarray:
    """The ``WORDS`` word hashes whose presence differs most, for its noise, between the two classes."""
    sides = []
    for mark in (0, 1):
        side = [s for s, m in zip(seen, y) if m == mark]
        sides.append((len(side), *np.unique(np.concatenate(side), return_counts=True)))
    every = np.union1d(sides[0][1], sides[1][1])
    share = []
    for total, words, counts in sides:
        full = np.zeros(len(every))
        full[np.searchsorted(every, words)] = counts
        share.append((full + 0.5) / (total + 1))
    noise = np.sqrt(share[0] / sides[0][0] + share[1] / sides[1][0])
    return np.sort(every[np.argsort(-np.abs(share[0] - share[1]) / noise, kind="stable")[:WORDS]])


def quality(
    docs: DataFrame,
    evidence: Evidence,
    base_rate: float,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
    path_col: str = "lang",
    least: float = LEAST,
) -> DataFrame:
    """The chance that each document is good, given its text, its path and its site.

    Returns one row per row of ``docs``: ``doc_id, evidence`` (log odds from
    the text alone, 0 for a text without words), ``site_rate`` and
    ``path_rate`` (shrunken rates of good documents, the document itself left
    out of its path's), ``p_good`` and ``accepted``. ``base_rate`` is the rate
    of good documents to assume before anything is known. Null sites and paths
    are groups like any other.
    """
    found = _judged(docs, F.struct(F.col(id_col).cast("long").alias("doc_id")), evidence, base_rate, text_col, site_col, path_col)
    return found.select("row.doc_id", "evidence", "site_rate", "path_rate", "p_good", (F.col("p_good") >= least).alias("accepted"))


def accepted_documents(
    docs: DataFrame,
    evidence: Evidence,
    base_rate: float,
    text_col: str = "text",
    site_col: str = "source",
    path_col: str = "lang",
    least: float = LEAST,
) -> DataFrame:
    """The rows of ``docs`` that ``quality`` accepts, with all their columns.

    Each row is judged by itself, whatever its id. Rows are written once, next
    to their evidence, and meet the small table of rates there: where Spark can
    broadcast that, no text is shuffled.
    """
    found = _judged(docs, F.struct("*"), evidence, base_rate, text_col, site_col, path_col)
    return found.where(F.col("p_good") >= least).select("row.*")


def _judged(
    docs: DataFrame, row: Column, evidence: Evidence, base_rate: float, text_col: str, site_col: str, path_col: str
) -> DataFrame:
    """``row, evidence, site_rate, path_rate, p_good`` of every row of ``docs``, ``row`` being what to carry along."""
    session.share_code(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(evidence)
    inputs = docs.select(
        row.alias("row"), F.col(site_col).cast("string").alias("site"), F.col(path_col).cast("string").alias("path"),
        F.col(text_col).cast("string").alias("text"),
    )
    schema = inputs.drop("text").schema.add("evidence", "double")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([shared.value.of(text) for text in utf8(batch.column(3))], pa.float64())
            yield pa.record_batch([*batch.columns[:3], found], names=["row", "site", "path", "evidence"])

    base = _odds(F.lit(min(1 - 1e-6, max(1e-6, base_rate))))
    scored = inputs.mapInArrow(rows, schema).withColumn("alone", _chance(F.col("evidence") + base))
    scored = session.scratch_table(scored, "quality")
    rates = session.scratch_table(group_rates(scored, "alone"), "quality")
    same = scored["site"].eqNullSafe(rates["site"]) & scored["path"].eqNullSafe(rates["path"])
    others = (rates["good"] - scored["alone"] + rates["strength"] * rates["site_rate"]) / (rates["docs"] - 1 + rates["strength"])
    p_good = _chance(F.col("evidence") + _odds(F.least(F.lit(1 - 1e-6), F.greatest(F.lit(1e-6), others))))
    return scored.join(rates, same).select("row", "evidence", rates["site_rate"], others.alias("path_rate"), p_good.alias("p_good"))


def group_rates(rows: DataFrame, value: str) -> DataFrame:
    """For each ``site`` and ``path``, the documents, the sum of ``value``, the site's shrunken rate, and how strongly that counts."""
    paths = rows.groupBy("site", "path").agg(F.count("*").alias("docs"), F.sum(value).alias("good"))
    sites = paths.groupBy("site").agg(F.sum("docs").alias("site_docs"), F.sum("good").alias("site_good"))
    every = sites.agg((F.sum("site_good") / F.sum("site_docs")).alias("rate"))
    sites = sites.crossJoin(F.broadcast(every))  # a single row
    strength = sites.agg(_strength("site_good", "site_docs", "rate").alias("site_strength"))
    sites = sites.crossJoin(F.broadcast(strength)).select(
        F.col("site").alias("of"),
        ((F.col("site_good") + F.col("site_strength") * F.col("rate")) / (F.col("site_docs") + F.col("site_strength"))).alias("site_rate"),
    )
    joined = paths.join(sites, F.col("site").eqNullSafe(F.col("of"))).drop("of")
    return joined.crossJoin(F.broadcast(joined.agg(_strength("good", "docs", "site_rate").alias("strength"))))


def _strength(good: str, docs: str, rate: str) -> Column:
    """How many documents a parent's rate counts for, by the method of moments.

    Group rates scatter around the parent's by chance, ``rate * (1 - rate) / docs``,
    and by how much the groups really differ; the less they do, the more the parent counts.
    """
    chance = F.col(rate) * (1 - F.col(rate))
    off = F.pow(F.col(good) / F.col(docs) - F.col(rate), 2)
    real = (F.sum(F.col(docs) * off) - F.sum(chance)) / F.sum(docs)
    return F.coalesce(F.least(F.lit(1e6), F.greatest(F.lit(1.0), F.avg(chance) / F.greatest(real, F.lit(1e-9)) - 1)), F.lit(1.0))


def _odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def _chance(odds: Column) -> Column:
    return 1 / (1 + F.exp(-odds))


def base_rate(labels: DataFrame, good: Column) -> float:
    """Share of good documents among the labelled ones; a half if there are none."""
    found = labels.agg(F.avg(good.cast("int"))).first()[0]
    return 0.5 if found is None else found

"""Scoring texts with a log-bilinear language model.

The model predicts each word from the one before. Frequent words are outputs
of their own, the others share an output with the words of the same ending; in
such a class, a word's chance follows from how often it was seen. Part of the
class is kept for words never seen, and shared by as many as there probably
are, judging by the words seen once and twice. So all words have a probability,
and they add up to one.

Word counts and the counts of neighbouring outputs come from all training
documents, as Spark aggregates. The weights are fitted to those counts in numpy
by noise-contrastive estimation, with the expectation over data and noise
taken in full instead of being sampled. One matrix product then gives the
normalised log-probabilities of every output after every other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import session
from reelrank.llm.texts import chunks, keyed, map_batches, to_arrow, utf8

#: Outputs for single words and for word endings, and the length of an ending in bytes.
WORDS, ENDINGS, ENDING_BYTES = 1023, 511, 3
#: Numbers that represent a word.
WIDTH = 32
#: Noise words for each true one, and steps of the fit.
NOISE, STEPS = 20, 150
#: The most that is taken from the count of a word seen in a class, for those not seen.
DISCOUNT = 0.75
#: The counts of about so many of the most frequent words go to every task; others are joined.
BROADCAST_WORDS = 1 << 18
SEED = 42

#: Outputs 0 and 1: the end of a text, which also stands before its first word, and words of any other ending.
_END, _OTHER = 0, 1
_CACHED_WORDS = 400_000


def _hash(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) - (1 << 63)


def _ending(word: bytes) -> int:
    return int.from_bytes(word[-ENDING_BYTES:], "big")


def words_of(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z as a-z."""
    return text.lower().split()


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (a 64-bit hash), ``ending`` and ``c``, how often it occurs in the column ``text``."""
    schema = to_arrow("word long, ending int, c long")

    def batch_of(counts: dict[bytes, int]) -> pa.RecordBatch:
        columns = [list(map(_hash, counts)), list(map(_ending, counts)), list(counts.values())]
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from collections import Counter

        counts: Counter = Counter()
        for batch in batches:
            for text in utf8(batch.column(0)):
                counts.update(words_of(text))
                if len(counts) > _CACHED_WORDS:
                    yield batch_of(counts)
                    counts.clear()
        yield batch_of(counts)

    found = texts.select("text").mapInArrow(count, "word long, ending int, c long")
    return found.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("c").alias("c"))


@dataclass
class Vocabulary:
    """Counts of the frequent words by hash, and the model's outputs."""

    hashes: np.ndarray
    counts: np.ndarray
    outputs: dict[int, int]
    endings: dict[int, int]
    class_tokens: np.ndarray
    class_words: np.ndarray
    class_discount: np.ndarray
    class_unseen: np.ndarray
    texts: int
    tokens: int
    words: int


def learn_vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """Choose the outputs from all word counts of ``texts`` training texts."""
    # The lowest count that at most BROADCAST_WORDS words reach, in steps of a sixteenth of a power of two.
    level = F.floor(F.log2("c") * 16)
    levels = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    reached, least = 0, 0
    for row in levels:
        reached += row["count"]
        if reached > BROADCAST_WORDS:
            least = row.level + 1
            break
    frequent = counts.where(level >= least).toArrow()
    hashes, endings, c = (frequent[n].to_numpy() for n in ("word", "ending", "c"))
    order = np.argsort(hashes)
    hashes, endings, c = hashes[order], endings[order], c[order]
    top = np.lexsort([hashes, -c])[:WORDS]
    own = counts.sparkSession.createDataFrame([(int(hashes[i]),) for i in top], "own long")
    rest = counts.join(F.broadcast(own), F.col("word") == F.col("own"), "left_anti")
    times = lambda c: F.count(F.when(F.col("c") == c, 1))
    classes = rest.groupBy("ending").agg(F.sum("c").alias("n"), F.count("*").alias("v"), times(1).alias("once"), times(2).alias("twice"))
    total = [x or 0 for x in classes.agg(F.sum("n"), F.sum("v"), F.sum("once"), F.sum("twice")).first()]
    largest = classes.orderBy(F.desc("n"), "ending").limit(ENDINGS).collect()
    first = 2 + len(top)
    size = first + len(largest)
    sums = np.zeros((4, size))
    sums[:, first:] = np.array([(r.n, r.v, r.once, r.twice) for r in largest]).reshape(-1, 4).T
    sums[:, _OTHER] = total - sums.sum(axis=1)
    class_tokens, class_words, once, twice = sums
    return Vocabulary(
        hashes, c, {int(hashes[i]): 2 + n for n, i in enumerate(top)}, {r.ending: first + i for i, r in enumerate(largest)},
        class_tokens, class_words, np.minimum(DISCOUNT, once / np.maximum(1, class_words)),
        np.maximum(1.0, once * (once - 1) / (2 * (twice + 1))),
        texts, texts + int(c[top].sum()) + total[0], (texts > 0) + len(top) + total[1],
    )


class WordIndex:
    """Numbers the words a task meets, with each one's hash, output and count (-1: not among the frequent)."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.clear()

    def clear(self) -> None:
        self.known: dict[bytes, int] = {}
        self.hashes, self.outputs, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int64)

    def places(self, words: list[list[bytes]]) -> list[np.ndarray]:
        """The number of each word of each text; numbers hold until the next call."""
        if len(self.known) > _CACHED_WORDS:
            self.clear()
        new = list(set().union(*words).difference(self.known))
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        v, hashes = self.vocabulary, np.fromiter(map(_hash, new), np.int64, len(new))
        outputs = [v.outputs.get(h) or v.endings.get(_ending(w), _OTHER) for h, w in zip(hashes.tolist(), new)]
        counts = np.full(len(new), -1)
        if len(v.hashes):
            at = np.minimum(np.searchsorted(v.hashes, hashes), len(v.hashes) - 1)
            counts = np.where(v.hashes[at] == hashes, v.counts[at], -1)
        self.hashes = np.concatenate([self.hashes, hashes])
        self.outputs = np.concatenate([self.outputs, np.array(outputs, np.int32)])
        self.counts = np.concatenate([self.counts, counts])
        return [np.fromiter(map(self.known.__getitem__, w), np.int64, len(w)) for w in words]


def neighbour_counts(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each output (column) follows each other one (row) in all of the column ``text``."""
    size = len(vocabulary.class_tokens)
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, pairs = WordIndex(shared.value), np.zeros(size * size, np.int64)
        for batch in batches:
            for some in chunks(utf8(batch.column(0))):
                words = list(map(words_of, some))
                ends = np.full(1, _END, np.int32)
                parts = [p for places in index.places(words) for p in (index.outputs[places], ends)]
                line = np.concatenate([ends, *parts]).astype(np.int64)
                pairs += np.bincount(line[:-1] * size + line[1:], minlength=size * size)
        seen = np.flatnonzero(pairs)
        yield pa.record_batch([pa.array(seen), pa.array(pairs[seen])], names=["pair", "n"])

    found = texts.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(size * size)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    return pairs.reshape(size, size)


def fit(pairs: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Natural log-probabilities of every output after every other, from a model fitted to their counts.

    The score of an output is the product of its vector with the one that the
    word before predicts, plus an offset. Noise-contrastive estimation teaches
    the scores to tell true neighbours from words drawn by frequency alone;
    the parameters move by Adam.
    """
    rng, size = np.random.default_rng(SEED), len(pairs)
    true = (pairs / max(1.0, pairs.sum())).astype(np.float32)
    before = true.sum(axis=1, keepdims=True)
    noise = ((pairs.sum(axis=0) + 1) / (pairs.sum() + size)).astype(np.float32)
    false, offset = NOISE * before * noise, np.log(NOISE * noise)
    weights = [
        rng.normal(0, 0.1, (size, WIDTH)).astype(np.float32),  # vectors of the word before
        np.eye(WIDTH, dtype=np.float32),  # how they predict
        rng.normal(0, 0.1, (size, WIDTH)).astype(np.float32),  # vectors of the outputs
        np.log(noise),
    ]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, steps + 1):
        vectors, turn, outputs, bias = weights
        predicted = vectors @ turn
        chance = predicted @ outputs.T
        chance += bias - offset
        np.tanh(np.multiply(chance, 0.5, out=chance), out=chance)
        chance = 0.5 * (1 + chance)
        error = (true + false) * chance - true
        back = error @ outputs
        slopes = [back @ turn.T, vectors.T @ back, error.T @ predicted, error.sum(axis=0)]
        rate = 0.05 * (1 - (step - 1) / steps)
        for w, slope, (first, second) in zip(weights, slopes, moments):
            first += 0.1 * (slope - first)
            second += 0.01 * (slope * slope - second)
            w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-12)
    vectors, turn, outputs, bias = weights
    scores = vectors @ turn @ outputs.T + bias
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


@dataclass
class LanguageModel:
    vocabulary: Vocabulary
    counts: DataFrame
    after: np.ndarray


def learn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LanguageModel:
    """A model of the texts of ``docs``; null texts count as empty."""
    texts = keyed(docs, id_col, text_col)
    counts = session.scratch_table(word_counts(texts), "neural_lm")
    vocabulary = learn_vocabulary(counts, texts.count())
    return LanguageModel(vocabulary, counts, fit(neighbour_counts(texts, vocabulary)) / np.float32(np.log(10)))


_PARTS = (
    "row long, doc_id long, n_tokens long, n_known long, base_score double, score double,"
    " rare array<struct<word:long, output:int, times:long>>"
)


def score(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of whole texts, their ends included, for every row of ``docs``.

    Returns ``doc_id, n_tokens, n_known`` (tokens that occur in the training
    texts), ``base_score`` (by word counts alone, each count plus one) and
    ``score`` (by the model). A null text counts as empty: only its end is
    scored.

    Tasks hold the counts of the frequent words. Rare ones are joined with the
    table of all counts, once per text, and added up.
    """
    spark, v = docs.sparkSession, model.vocabulary
    shared, width = spark.sparkContext.broadcast((v, model.after)), v.tokens + v.words + 1

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, after = shared.value
        index, row = WordIndex(vocabulary), TaskContext.get().partitionId() << 40
        end = np.full(1, _END, np.int32)
        end_base = np.log10((vocabulary.texts + 1) / width)
        for batch in batches:
            docs, out = iter(batch.column(0).to_pylist()), []
            for some in chunks(utf8(batch.column(1))):
                all_places = index.places(list(map(words_of, some)))
                inside = _inside(vocabulary, index.outputs, index.counts)
                base = np.log10((np.maximum(index.counts, 0) + 1) / width)
                for places in all_places:
                    line = np.concatenate([end, index.outputs[places], end])
                    known = index.counts[places] >= 0
                    common = places[known]
                    rare, times = np.unique(places[~known], return_counts=True)
                    columns = index.hashes[rare].tolist(), index.outputs[rare].tolist(), times.tolist()
                    out.append({
                        "row": row, "doc_id": next(docs), "n_tokens": len(places) + 1,
                        "n_known": len(common) + (vocabulary.texts > 0), "base_score": float(base[common].sum() + end_base),
                        "score": float(after[line[:-1], line[1:]].sum(dtype=float) + inside[common].sum()),
                        "rare": [{"word": w, "output": o, "times": n} for w, o, n in zip(*columns)],
                    })
                    row += 1
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = to_arrow(_PARTS)
    parts = session.scratch_table(keyed(docs, id_col, text_col).mapInArrow(rows, _PARTS), "neural_lm")
    return _with_rare_words(spark, parts, model, width)


def _inside(v: Vocabulary, outputs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Log10 chance of words with these counts within their output; a word that is its own output has no other in it."""
    shared = (outputs == _OTHER) | (outputs >= 2 + len(v.outputs))
    mass = np.maximum(counts - v.class_discount[outputs], 1e-9) / (v.class_tokens[outputs] + 1)
    return np.where(shared, np.log10(mass), 0.0)


def _with_rare_words(spark: SparkSession, parts: DataFrame, model: LanguageModel, width: int) -> DataFrame:
    v = model.vocabulary
    classes = spark.createDataFrame(
        [(i, *map(float, sums)) for i, sums in enumerate(zip(v.class_tokens, v.class_words, v.class_discount, v.class_unseen))],
        "output int, n double, v double, discount double, unseen double",
    )
    rare = parts.select("row", F.explode("rare").alias("r")).select("row", "r.*")
    counted = rare.join(model.counts.select("word", "c"), "word", "left").join(F.broadcast(classes), "output")
    c, times = F.coalesce("c", F.lit(0)), F.col("times")
    mass = F.when(c > 0, c - F.col("discount")).otherwise((F.col("v") * F.col("discount") + 1) / F.col("unseen")) / (F.col("n") + 1)
    added = counted.groupBy("row").agg(
        F.sum(F.when(c > 0, times).otherwise(0)).alias("more_known"), F.sum(times * F.log10((c + 1) / F.lit(float(width)))).alias("more_base"),
        F.sum(times * F.log10(mass)).alias("more_score"),
    )
    total = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return parts.drop("rare").join(added, "row", "left").select(
        "doc_id", "n_tokens", total("n_known", "more_known"), total("base_score", "more_base"), total("score", "more_score")
    )

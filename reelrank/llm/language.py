"""Language identification by error-correcting output codes.

Every language gets a codeword of bits, and one binary classifier over hashed
byte n-grams learns each bit. A text takes the language whose codeword has the
smallest loss over all classifiers, so that a few wrong bits do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank import session
from reelrank.llm import logistic
from reelrank.llm.texts import keyed, map_batches, utf8

UNKNOWN = "und"
#: Documents each language is learned from, about, and the n-gram buckets.
SAMPLE_DOCS, BUCKETS = 500, 1 << 13
#: Documents all languages together are learned from, about; with more than a hundred languages, each gets fewer.
#: The calling process holds up to 33 KB for each, mostly far less.
ALL_SAMPLE_DOCS = 50_000
#: Bits of a codeword per doubling of the number of languages, beyond four.
BITS = 12
#: A text is ambiguous if the runner-up is at least so likely, compared with the winner.
AMBIGUOUS = 0.5
SEED = 42

_LETTER = regex.compile(r"\p{L}")
#: ASCII letters become small ones, other ASCII characters separate words.
_LETTERS = bytes(c if c >= 0x80 or chr(c).isalpha() else 0x20 for c in range(256)).lower()


def ngrams(text: bytes) -> np.ndarray:
    """How often the byte n-grams (1 to 4) of a text's letters fall in each bucket, scaled to unit length."""
    data = np.frombuffer(b" " + b" ".join(text.translate(_LETTERS).split()) + b" ", np.uint8).astype(np.uint32)
    counts = np.zeros(BUCKETS, np.float32)
    gram = np.zeros(len(data), np.uint32)
    for n in range(1, 5):
        if len(data) < n:
            break
        gram = (gram[: len(data) - n + 1] << np.uint32(8)) | data[n - 1 :]
        mixed = (gram + np.uint32(n)) * np.uint32(2654435761)
        counts += np.bincount(mixed >> np.uint32(32 - BUCKETS.bit_length() + 1), minlength=BUCKETS)
    counts = np.sqrt(counts)
    return counts / max(1e-9, float(np.sqrt(counts @ counts)))


def codewords(languages: int, seed: int = SEED) -> np.ndarray:
    """A codeword of 0 and 1 for each language.

    Up to five languages get all ways to split them in two. More get random
    balanced splits, those of a few draws whose closest words are furthest apart.
    """
    if languages <= 5:
        splits = range(1, 1 << max(0, languages - 1))
        return np.array([[s >> i & 1 for s in splits] for i in range(languages)], np.float32).reshape(languages, len(splits))
    rng, bits = np.random.default_rng(seed), int(BITS * np.log2(languages))
    best, gap = None, -1
    for _ in range(20):
        half = np.arange(languages) % 2
        words = np.stack([rng.permutation(half) for _ in range(bits)], axis=1).astype(np.float32)
        apart = words @ (1 - words.T) + (1 - words) @ words.T
        nearest = (apart + bits * np.eye(languages)).min()
        if nearest > gap:
            best, gap = words, nearest
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def predict(self, texts: list[bytes]) -> Iterator[tuple[str, float, bool]]:
        """Language, its likelihood among all learned ones, and whether another one is nearly as likely."""
        for text in texts:
            if not self.languages or not _LETTER.search(text.decode()):
                yield UNKNOWN, 0.0, False
                continue
            odds = ngrams(text) @ self.weights + self.offsets
            loss = np.logaddexp(0, (1 - 2 * self.codes) * odds).sum(axis=1)
            likely = np.exp(loss.min() - loss)
            winner, others = int(loss.argmin()), np.sort(likely)[:-1]
            yield self.languages[winner], float(1 / likely.sum()), bool(len(others) and others[-1] >= AMBIGUOUS)


def learn(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """A model of the languages in ``labelled``; rows without a language or text teach nothing, those without an id do.

    Fitted on ``SAMPLE_DOCS`` documents of a language or so, chosen by their
    id's hash, or fewer where there are very many languages, but at least one.
    Each counts twice: as a whole, and by a few words of it, so that short texts
    are learned too.
    """
    docs = keyed(labelled.withColumn("_lang", F.col(lang_col)), id_col, text_col, "_lang").where(
        "_lang is not null and text is not null"
    )
    chance = F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(1 << 40))
    sizes = session.scratch_table(
        docs.groupBy(F.col("_lang").alias("of")).agg(F.count("*").alias("count"), F.min(chance).alias("lowest")), "language"
    )
    each = max(1, min(SAMPLE_DOCS, ALL_SAMPLE_DOCS // max(1, sizes.count())))
    share = (F.col("count") <= each) | (chance == F.col("lowest")) | (chance < F.lit(float(each << 40)) / F.col("count"))
    sample = docs.join(sizes, F.col("_lang") == F.col("of")).where(share).select("doc_id", "text", "_lang")

    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc, text, lang in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), batch.column(2).to_pylist()):
            words = text.split()
            start = (doc or 0) * 7919 % max(1, len(words) - 3)
            for part in (text, b" ".join(words[start : start + 4])):
                if _LETTER.search(part.decode()):
                    seen = ngrams(part)
                    at = np.flatnonzero(seen)
                    yield lang, at.astype(np.uint16).tobytes(), seen[at].astype(np.float16).tobytes()

    found = map_batches(sample, rows, "lang string, places binary, grams binary").toArrow().sort_by(
        [("lang", "ascending"), ("places", "ascending"), ("grams", "ascending")]
    )
    names, places, grams = (found[column].to_pylist() for column in found.column_names)
    del found
    languages = sorted(set(names))
    codes = codewords(len(languages))
    number = {name: i for i, name in enumerate(languages)}
    x, y = logistic.SparseRows(places, grams, BUCKETS), codes[[number[n] for n in names]] if names else codes
    return LanguageModel(languages, codes, *logistic.fit(x, y, penalty=1e-5, epochs=12))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score, ambiguous`` for every row of ``docs``.

    ``score`` is the likelihood of the language among all that the model knows.
    A text that is null or has no letter is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        found = shared.value.predict(utf8(batch.column(1)))
        yield from ((doc, *row) for doc, row in zip(batch.column(0).to_pylist(), found))

    return map_batches(keyed(docs, id_col, text_col), rows, "doc_id long, lang_pred string, score double, ambiguous boolean")

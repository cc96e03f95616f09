"""Token-id files with a shared compression dictionary.

Texts are encoded by a given tokenizer and every document is compressed on
its own, so that a reader can open one document without the ones around it.
A zstandard dictionary trained on serialised id arrays makes up for the lack
of context in short documents.

The files are one folder with two Parquet tables, so that they can lie in any
store Spark reaches:

``dictionary``
    one row: ``hash`` (first 16 hex digits of the SHA-256), ``data``, and
    ``id_bytes``, the width of a stored id.
``packs``
    documents in ascending id order, up to ``PACK_DOCS`` a row: ``file`` and
    ``start`` (ids before the pack in its file), ``first_doc`` and
    ``last_doc``, ``dictionary`` (the hash its frames need), ``doc_ids``,
    ``n_tokens``, ``ends`` (where each document's frame ends in ``frames``)
    and ``frames``.
"""

from __future__ import annotations

import functools
import hashlib
import os
import unicodedata
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.texts import as_batch, chunks, id_bounds, keyed, map_batches, to_arrow, utf8

END_ID = 2
PACK_DOCS, PACK_BYTES = 1024, 4 << 20
#: Documents a file holds, about, unless that makes too many files.
FILE_DOCS, MAX_FILES = 8192, 1 << 14
#: The dictionary's size, and about how many documents it is trained on, of
#: each no more than so many characters.
DICTIONARY_BYTES, DICTIONARY_SAMPLES, SAMPLE_CHARS = 64 << 10, 1500, 4000
LEVEL = 3

#: A line that is a word of letters with at most ASCII punctuation after it, other than an apostrophe, or any line.
_PLAIN = regex.compile(r"^(?:(\p{L}+)([!-&(-/:-@\[-`{-~]*)|.+)$", regex.MULTILINE)


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, word by word.

    Such a tokenizer never joins characters across white space and takes capitals
    as small letters, so each distinct word is encoded once and remembered. Of
    those seen before the last ``max_words``, only words in use are kept. When
    the tokenizer also splits letters from punctuation and marks word ends, as
    checked on the first use, plain words skip its slower steps.
    """

    def __init__(self, definition: bytes, max_words: int = 250_000):
        from tokenizers import Tokenizer, pre_tokenizers

        self.full = Tokenizer.from_buffer(definition)
        self.letters = Tokenizer.from_buffer(definition)
        self.letters.normalizer = None
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ])
        vocabulary = self.full.get_vocab()
        self.id_type = id_type(len(vocabulary))
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}
        self.before: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}
        self.max_words = max_words
        probe = "wort größe,- the. zzyzx".encode().split()
        self.small = self._whole([b"WoRd"]) == self._whole([b"word"])
        self.fast = self.small and bool(self.ends.any()) and self._plain(probe) == dict(zip(probe, self._whole(probe)))

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each UTF-8 text, serialised as ``id_type``."""
        for some in chunks(texts):
            split = [(t.lower() if self.small else t).split() for t in some]
            if len(self.known) > self.max_words:
                self.before, self.known, self.parts = self.known, {}, {"": b""}
            new = set().union(*split).difference(self.known)
            again = new.intersection(self.before)
            self.known.update(zip(again, map(self.before.__getitem__, again)))
            self._learn(list(new - again))
            yield from (b"".join(map(self.known.__getitem__, words)) for words in split)

    def _learn(self, words: list[bytes]) -> None:
        found = self._plain(words) if self.fast else {}
        rest = [w for w in words if w not in found]
        self.known.update(found)
        self.known.update(zip(rest, self._whole(rest)))

    def _whole(self, words: list[bytes]) -> list[bytes]:
        found = self.full.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        return [np.array(e.ids, self.id_type).tobytes() for e in found]

    def _plain(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of those ``words`` that are letters, with punctuation at most after them."""
        lines = b"\n".join(words).decode()
        if not _is_normal(lines):
            words = [w for w in words if _is_normal(w.decode())]
            lines = b"\n".join(words).decode()
        split = _PLAIN.findall(lines.lower())
        new = list({p for parts in split for p in parts}.difference(self.parts))
        if new:
            ids = np.array(self.letters.encode_batch_fast([" ".join(new)], add_special_tokens=False)[0].ids, self.id_type)
            cuts = ((np.flatnonzero(self.ends[ids]) + 1) * ids.itemsize).tolist()
            if len(cuts) != len(new) or len(split) != len(words):
                return {}
            data = ids.tobytes()
            self.parts.update(zip(new, (data[a:b] for a, b in zip([0, *cuts], cuts))))
        return {w: self.parts[a] + self.parts[b] for w, (a, b) in zip(words, split) if a}


def _is_normal(text: str) -> bool:
    """Whether small letters are all that the tokenizer's normaliser makes of a text.

    A capital sigma has two small forms, which only the tokenizer tells apart its own way.
    """
    return text.isascii() or unicodedata.is_normalized("NFC", text) and "\u03a3" not in text


def id_type(vocabulary: int) -> np.dtype:
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


@functools.lru_cache(maxsize=2)
def _encoder(definition: bytes) -> WordEncoder:
    """One encoder for each worker process, which keeps the words it has seen from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(definition)


def train_dictionary(docs: DataFrame, definition: bytes) -> bytes:
    """A zstandard dictionary from the serialised ids of about ``DICTIONARY_SAMPLES`` documents, chosen by their id's hash.

    Empty if there is too little text to train on. It only decides how small
    the files get.
    """
    share = min(1.0, DICTIONARY_SAMPLES / max(1, docs.count()))
    picked = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        yield from ((ids,) for ids in _encoder(definition).encode(utf8(batch.column(0))) if ids)

    short = picked.select(F.substring("text", 1, SAMPLE_CHARS).alias("text"))
    samples = [r.ids for r in map_batches(short, rows, "ids binary").collect()]
    if len(samples) < 8 or sum(map(len, samples)) < 4 * DICTIONARY_BYTES:
        return b""
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text of ``docs`` and write the ids to ``folder``, in ascending order of ``id_col``.

    ``tokenizer`` is the path of a definition for the ``tokenizers`` library
    whose tokens never span white space. Each document's ids end with
    ``end_id``; a null or empty text has only that. Documents without an id
    come first, repeated ids stand next to each other.
    """
    spark, docs = docs.sparkSession, keyed(docs, id_col, text_col)
    with open(tokenizer, "rb") as file:
        definition = file.read()
    data = train_dictionary(docs, definition)
    name, width = hashlib.sha256(data).hexdigest()[:16], _encoder(definition).id_type.itemsize
    spark.createDataFrame([(name, data, width)], "hash string, data binary, id_bytes int").coalesce(1).write.parquet(
        f"{folder}/dictionary"
    )
    end = np.array([end_id], f"<u{width}").tobytes()
    shared = spark.sparkContext.broadcast((definition, data))
    bounds = id_bounds(docs, "doc_id", FILE_DOCS, MAX_FILES)
    placed = map_batches(docs, _framer(shared, bounds, end), "file int, doc_id long, n long, frame binary")
    (
        placed.repartitionById(len(bounds) + 1, F.col("file"))
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "frame")
        .mapInArrow(functools.partial(_packs, name, to_arrow(_PACKS)), _PACKS)
        .write.option("compression", "uncompressed")
        .parquet(f"{folder}/packs")
    )
    shared.destroy()


def _framer(shared, bounds: np.ndarray, end: bytes):
    def frames(batch: pa.RecordBatch) -> Iterator[tuple]:
        definition, data = shared.value
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(data) if data else None)
        for doc, ids in zip(batch.column("doc_id").to_pylist(), _encoder(definition).encode(utf8(batch.column("text")))):
            file = 0 if doc is None else int(np.searchsorted(bounds, doc))
            yield file, doc, len(ids) // len(end) + 1, packer.compress(ids + end)

    return frames


_PACKS = (
    "file int, start long, ids long, first_doc long, last_doc long, dictionary string,"
    " doc_ids array<long>, n_tokens array<long>, ends array<long>, frames binary"
)


def _packs(dictionary: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One file's documents, in order, gathered into packs."""
    file, start = TaskContext.get().partitionId(), 0
    docs, counts, frames, held = [], [], [], 0

    def pack() -> pa.RecordBatch:
        named = [d for d in docs if d is not None]
        row = (
            file, start, sum(counts), min(named, default=None), max(named, default=None), dictionary,
            docs, counts, np.cumsum(list(map(len, frames))).tolist(), b"".join(frames),
        )
        return as_batch([row], schema)

    for batch in batches:
        for doc, n, frame in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "n", "frame"))):
            if docs and (len(docs) == PACK_DOCS or held + len(frame) > PACK_BYTES):
                yield pack()
                start += sum(counts)
                docs, counts, frames, held = [], [], [], 0
            docs.append(doc)
            counts.append(n)
            frames.append(frame)
            held += len(frame)
    if docs:
        yield pack()


def read_token_files(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id, start, tokens`` of every document in ``folder``, or only of those in ``doc_ids``.

    ``start`` is the number of ids before the document in all files. For a few
    documents, only the packs that can hold them are read and only their own
    frames are opened.
    """
    return _open(spark, folder, "tokens array<long>", lambda ids: ids.tolist(), doc_ids)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in ``folder``.

    The checksum is taken over the ids as little-endian 32-bit integers.
    """
    digest = lambda ids: zlib.crc32(ids.astype("<u4").tobytes())
    return _open(spark, folder, "ids_crc32 long", digest).select("doc_id", "start", "n_tokens", "ids_crc32")


def _open(spark: SparkSession, folder: str, column: str, value, doc_ids: list[int] | None = None) -> DataFrame:
    table = spark.read.parquet(f"{folder}/dictionary").first()
    packs, wanted = spark.read.schema(_PACKS).parquet(f"{folder}/packs"), doc_ids and set(doc_ids)
    files = packs.groupBy("file").agg(F.sum("ids").alias("ids"))
    before = F.sum("ids").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("file", F.coalesce(before, F.lit(0)).alias("before"))  # MAX_FILES rows at most
    if wanted is not None:
        packs = packs.where(F.exists(F.lit(sorted(wanted)), lambda d: d.between(F.col("first_doc"), F.col("last_doc"))))

    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        opener = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(table.data) if table.data else None)
        for pack in batch.to_pylist():
            if pack["dictionary"] != table.hash:
                raise ValueError(f"frames need dictionary {pack['dictionary']}, the folder has {table.hash}")
            start, begin = pack["start"], 0
            for doc, n, end in zip(pack["doc_ids"], pack["n_tokens"], pack["ends"]):
                if wanted is None or doc in wanted:
                    ids = np.frombuffer(opener.decompress(pack["frames"][begin:end]), f"<u{table.id_bytes}")
                    yield doc, start, len(ids), value(ids)
                start, begin = start + n, end

    placed = packs.join(F.broadcast(files), "file").withColumn("start", F.col("start") + F.col("before"))
    needed = placed.select("start", "dictionary", "doc_ids", "n_tokens", "ends", "frames")
    return map_batches(needed, rows, f"doc_id long, start long, n_tokens long, {column}")

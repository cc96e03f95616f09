"""Near-duplicate documents by SimHash and vantage-point trees.

Each text gets a 64-bit fingerprint: bit ``i`` is set when it is set in more
than half of the hashes of the text's word shingles. Texts whose fingerprints
differ in a few bits at most are near copies, and near copies of near copies
form one group.

The fingerprints are partitioned by a vantage-point tree: each inner node
splits them by their Hamming distance to one fingerprint. By the triangle
inequality, two fingerprints within ``max_bits`` of each other can only part
at a node when both are within ``max_bits`` of its boundary, so copying the
fingerprints just inside every boundary to the outer side brings each near
pair together in at least one shard. A shard is searched exactly by the same
rule, down to small leaves compared in full, and reports a spanning forest of
its links instead of all pairs.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank import session
from reelrank.llm.components import components
from reelrank.llm.texts import keyed, map_batches, utf8

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Fingerprints a shard should hold, and the most shards of a tree. Beyond
#: that, shards grow and are split further inside their own task.
SHARD_ROWS = 2048
MAX_SHARDS = 1 << 14
#: Fingerprints sampled per shard to place the boundaries of the tree.
SAMPLE_PER_SHARD = 32

_LEAF = 512
_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one UTF-8 text; 0 for a text without words.

    Letters A-Z count as a-z, words are separated by ASCII white space, and
    a text of fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    majority = 2 * _bit_counts(hashes) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many hashes have each of the 64 bits set.

    Eight bits at a time are added up in the eight bytes of one integer,
    which holds 255 hashes without overflow.
    """
    padded = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
    padded[: len(hashes)] = hashes
    rows = padded.reshape(-1, 255)
    counts = np.empty((8, 8), np.int64)
    for bit in range(8):
        lanes = ((rows >> np.uint64(bit)) & _LANES).sum(axis=1, dtype=np.uint64)
        counts[:, bit] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts.ravel()


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, print`` and further columns of ``docs``: every document's fingerprint as a signed 64-bit integer."""
    more = [c for c in docs.columns if c not in ("doc_id", "text")]

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = np.array([fingerprint(t, shingle_words) for t in utf8(batch.column(1))], np.uint64)
        return pa.record_batch([batch.column(0), pa.array(prints.view(np.int64)), *batch.columns[2:]], names=["doc_id", "print", *more])

    schema = ", ".join(["doc_id long", "print long", *(f"{c} {docs.schema[c].dataType.simpleString()}" for c in more)])
    return map_batches(docs.select("doc_id", "text", *more), rows, schema)


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group the documents of ``docs`` into near copies.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16
    lowercase hex digits) and ``component_id``, the smallest ``doc_id`` that
    can be reached over links of at most ``max_bits`` differing bits, the
    document's own included. Texts that are null, empty or without words
    share fingerprint zero and are linked like any other. Repeated rows are
    kept. A row without an id takes the group of its fingerprint, and a null
    group when no row with that fingerprint has an id.
    """
    prints = session.scratch_table(fingerprints(keyed(docs, id_col, text_col), shingle_words), "simhash")
    distinct = session.scratch_table(
        prints.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("first_id")), "simhash"
    )
    groups = components(links(distinct, max_bits)).withColumnsRenamed({"node": "first_id"})
    classes = session.scratch_table(
        distinct.join(groups, "first_id", "left").select(
            "print", F.coalesce("component", "first_id").alias("component_id")
        ),
        "simhash",
    )
    return prints.join(classes, "print", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_of_each(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with only one row of each group of near copies, all columns kept.

    That is the one with the lowest id; of rows with the same id, or if none
    has an id, the first one stored. Rows are told apart by their file and
    their place in it, so tables that don't come straight from Parquet files
    are written first.
    """
    docs = _stored(docs)
    keys = {"file": F.xxhash64("_metadata.file_path"), "place": F.col("_metadata.row_index")}
    texts = keyed(docs, id_col, text_col, *(key.alias(name) for name, key in keys.items()))
    prints = session.scratch_table(fingerprints(texts, shingle_words), "simhash")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "file", "place")).alias("best")
    distinct = session.scratch_table(prints.groupBy("print").agg(first).withColumn("first_id", F.col("print")), "simhash")
    groups = components(links(distinct, max_bits)).withColumnsRenamed({"node": "first_id"})
    best = distinct.join(groups, "first_id", "left").groupBy(F.coalesce("component", "first_id")).agg(F.min("best").alias("best"))
    copies = prints.join(best.select("best.file", "best.place"), ["file", "place"], "left_anti").select("file", "place")
    copies = session.scratch_table(copies, "simhash")
    rows = docs.select(F.struct("*").alias("row"), *(key.alias(name) for name, key in keys.items()))
    return rows.join(copies, ["file", "place"], "left_anti").select("row.*")


def _stored(docs: DataFrame) -> DataFrame:
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        return session.scratch_table(docs, "simhash")
    return docs


def links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``max_bits`` of each other.

    ``distinct`` holds each fingerprint once, as ``first_id, print``. Links
    that follow from others are left out.
    """
    vantages, radii = _grow_tree(distinct, max_bits)
    depth = (len(vantages) + 1).bit_length() - 1

    def route(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, prints = batch.column("first_id").to_numpy(), batch.column("print").to_numpy().view(np.uint64)
        node = np.zeros(len(ids), np.int64)
        for _ in range(depth):
            far = np.bitwise_count(prints ^ vantages[node]).astype(np.int64)
            inner, outer = far <= radii[node], far > radii[node] - max_bits
            ids, prints = np.concatenate([ids[inner], ids[outer]]), np.concatenate([prints[inner], prints[outer]])
            node = np.concatenate([2 * node[inner] + 1, 2 * node[outer] + 2])
        columns = [pa.array(node), pa.array(ids), pa.array(prints.view(np.int64))]
        return pa.record_batch(columns, names=["shard", "first_id", "print"])

    def search(shard: pa.Table) -> pa.Table:
        ids, prints = shard["first_id"].to_numpy(), shard["print"].to_numpy().view(np.uint64)
        order = np.argsort(ids)
        roots = near_groups(prints[order], max_bits)
        linked = roots != np.arange(len(roots))
        ids = ids[order]
        return pa.table({"a": ids[linked], "b": ids[roots[linked]]})

    sharded = map_batches(distinct.select("first_id", "print"), route, "shard long, first_id long, print long")
    return sharded.groupBy("shard").applyInArrow(search, "a long, b long")


def _grow_tree(distinct: DataFrame, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Vantage points and radii of a complete tree, children of ``i`` at ``2i + 1`` and ``2i + 2``.

    Placed on a sample of at most ``MAX_SHARDS * SAMPLE_PER_SHARD``
    fingerprints or so, chosen by their hash; the tree only decides how evenly
    the work is split, never which links are found.
    """
    count = distinct.count()
    shards = 1
    while shards < MAX_SHARDS and shards * SHARD_ROWS < count:
        shards *= 2
    share = min(1.0, shards * SAMPLE_PER_SHARD / max(1, count))
    picked = distinct.where((F.pmod(F.xxhash64("print"), F.lit(1 << 30)) < int(share * (1 << 30)))).select("print")
    sample = np.sort(picked.toArrow()["print"].to_numpy()).view(np.uint64)
    vantages, radii = np.zeros(shards - 1, np.uint64), np.full(shards - 1, 64)
    regions = {0: np.random.default_rng(SEED).permutation(sample)}
    for node in range(shards - 1):
        region = regions.pop(node)
        if len(region):
            vantages[node] = region[0]
            far = np.bitwise_count(region ^ region[0]).astype(np.int64)
            radii[node] = int(np.median(far[1:])) if len(far) > 1 else 32
            inner = far <= radii[node]
        else:
            inner = np.zeros(0, bool)
        regions[2 * node + 1], regions[2 * node + 2] = region[inner][::-1], region[~inner][::-1]
    return vantages, radii


def near_groups(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint, the lowest position in its group of near ones."""
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    regions = [np.arange(len(prints))]
    while regions:
        region = regions.pop()
        if len(region) > _LEAF:
            far = np.bitwise_count(prints[region] ^ prints[region[len(region) // 2]]).astype(np.int64)
            radius = int(np.median(far))
            inner, outer = region[far <= radius], region[far > radius - max_bits]
            if max(len(inner), len(outer)) < 0.95 * len(region):
                regions += [inner, outer]
                continue
        for start in range(0, len(region), _LEAF):
            rows = region[start : start + _LEAF]
            near = np.bitwise_count(prints[rows][:, None] ^ prints[region[start:]][None, :]) <= max_bits
            i, j = np.nonzero(near)
            i, j = rows[i], region[start + j]
            kept = _forest(i[i != j], j[i != j])
            left.append(kept[0])
            right.append(kept[1])
    return _roots(len(prints), np.concatenate(left), np.concatenate(right))


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as connect what the links ``a``-``b`` connect."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    roots = _roots(len(nodes), places[: len(a)], places[len(a) :])
    linked = roots != np.arange(len(nodes))
    return nodes[linked], nodes[roots[linked]]


def _roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The lowest node each of ``count`` nodes can reach over the links ``a``-``b``."""
    root = np.arange(count)
    while len(a):
        at_a, at_b = root[a], root[b]
        open_ = at_a != at_b
        a, b, at_a, at_b = a[open_], b[open_], at_a[open_], at_b[open_]
        np.minimum.at(root, np.maximum(at_a, at_b), np.minimum(at_a, at_b))
        while (root != root[root]).any():
            root = root[root]
    return root

import itertools
import random

import xxhash

from reelrank.llm import simhash
from reelrank.llm.components import components


def plain_fingerprint(text: str) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(nodes: dict[int, int], max_bits: int) -> dict[int, int]:
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(nodes, 2):
            if (nodes[a] ^ nodes[b]).bit_count() <= max_bits and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def made_up_texts() -> list[tuple[int, str | None, str]]:
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(150):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([1, 2, 5, 60, 400]))]
        rows.append(" ".join(words))
        if i % 3 == 0:
            for _ in range(3):
                words = words.copy()
                words[rng.randrange(len(words))] = "changed"
                rows.append("\n".join(words).upper())
    rows += [None, "", " \t\n", "É é É", rows[0], rows[0]]
    rng.shuffle(rows)
    return [(i * 7 - 50, text, "clash") for i, text in enumerate(rows)]


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 16)
    rows = made_up_texts()
    frame = spark.createDataFrame(rows, "doc_id int, text string, component_id string").repartition(5)
    got = {r.doc_id: r for r in simhash.near_duplicates(frame, max_bits=6).collect()}
    prints = {i: plain_fingerprint(t or "") for i, t, _ in rows}
    want = plain_groups(prints, 6)
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == want
    assert len(set(want.values())) < len(want) - 20


def test_dense_cluster_is_searched_whole():
    import numpy as np

    rng = np.random.default_rng(1)
    flips = [np.uint64(1) << rng.integers(0, 64, 900).astype(np.uint64) for _ in range(4)]
    prints = np.unique(np.uint64(12345) ^ flips[0] ^ flips[1] ^ flips[2] ^ flips[3])
    nodes = dict(enumerate(int(p) for p in prints))
    want = plain_groups(nodes, 2)
    assert simhash.near_groups(prints, 2).tolist() == [want[i] for i in range(len(prints))]


def test_empty_table_null_ids_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    frame = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "a b c"), (None, "x")], schema)
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicates(frame).collect())
    assert got == [(0, 0), (0, 3), (3, 3), (3, 3)]


def test_one_row_of_each_group_stays(spark, scratch):
    """Repeated ids and missing ones leave one row each, whether the table is stored or not."""
    rows = [
        (None, "a b c", 1), (3, "a b c", 2), (3, "a b c", 3), (5, "A B C", 4), (None, "x", 5), (None, "x", 6), (7, "y z", 7),
        (7, "other words here", 8), (7, "other words here", 9), (None, None, 10), (9, "", 11),
    ]
    frame = spark.createDataFrame(rows, "doc_id long, text string, place int").coalesce(1)
    frame.write.parquet(f"{scratch}/docs")
    for docs in (frame, spark.read.parquet(f"{scratch}/docs")):
        kept = simhash.one_of_each(docs)
        assert kept.columns == frame.columns
        got = sorted((str(r.doc_id), (r.text or "").lower()) for r in kept.collect())
        assert got == [("3", "a b c"), ("7", "other words here"), ("7", "y z"), ("9", ""), ("None", "x")]
    assert simhash.one_of_each(frame.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(10, 40)]
    star = [(100, i) for i in range(101, 130)]
    got = components(spark.createDataFrame(chain + star + [(7, 7), (130, 129), (None, 4)], "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {
        **{i: 10 for i in range(11, 41)}, **{i: 100 for i in range(101, 131)}
    }
    assert len(got) == 60

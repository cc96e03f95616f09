import heapq
import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelrank.llm import mixing


def plain_apportionment(weights: dict[int, float], seats: int) -> dict[int, int]:
    quota = dict.fromkeys(weights, 0)
    heap = [(-w, k) for k, w in weights.items() if w > 0]
    heapq.heapify(heap)
    for _ in range(seats if heap else 0):
        _, k = heapq.heappop(heap)
        quota[k] += 1
        heapq.heappush(heap, (-weights[k] / (2 * quota[k] + 1), k))
    return quota


def test_apportionment_equals_giving_out_seats_one_by_one(spark):
    rng = random.Random(3)
    groups = {g: {k: rng.choice([0, rng.random(), 100 * rng.random()]) for k in range(rng.randint(1, 30))} for g in range(40)}
    seats = {g: rng.choice([0, 1, 7, 500]) for g in groups}
    rows = [(g, k, float(w), seats[g]) for g, ws in groups.items() for k, w in ws.items()]
    frame = spark.createDataFrame(rows, "g int, k int, w double, n int")
    got = mixing.apportion(frame, F.col("n"), "w", ("g",), ("k",)).collect()
    assert {(r.g, r.k): r.quota for r in got} == {
        (g, k): q for g, ws in groups.items() for k, q in plain_apportionment(ws, seats[g]).items()
    }


def plain_targets(sizes: dict, share: float = 1.5) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, free, left = {}, set(names), share * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 2 * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in free}
        target |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        free -= over
    return target


def made_up_documents():
    rng = random.Random(9)
    sources = [None, "", "a", "B", "é", "z"] + ["hot"] * 9
    rows = [(i, " \t".join(["w"] * rng.choice([0, 1, 20, 300])), rng.choice(sources), i) for i in range(900)]
    return rows + [(5000, "x " * 90000, "z", 0), (5001, None, "a", 0), (5002, "only", "tiny", 0)]


@pytest.fixture(scope="module")
def mixed(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, size int").repartition(7)
    sized = mixing.sized_documents(docs, F.col("doc_id"), F.col("text"), F.col("source"), F.col("doc_id"))
    return rows, docs, sized, mixing.mix(sized).collect()


def test_targets_and_taken_words(spark, mixed, monkeypatch):
    rows, _, sized, got = mixed
    size = {i: len((t or "").split()) for i, t, *_ in rows}
    by_source, taken = defaultdict(int), defaultdict(int)
    for i, _, s, _ in rows:
        by_source[s] += size[i]
    want = plain_targets(by_source)
    assert {r.doc: r.size for r in got} == size
    for r in got:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == by_source[r.source]
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    for s, words in taken.items():
        assert abs(words - want[s]) <= max(256, 0.02 * want[s])
    again = mixing.mix(sized.repartition(3)).collect()
    assert {r.doc: (r.passes, r.pieces) for r in again} == {r.doc: (r.passes, r.pieces) for r in got}
    monkeypatch.setattr(mixing, "SHARD_DOCS", 50)
    total = sum(r.taken for r in mixing.mix(sized).collect())
    assert total == pytest.approx(sum(want.values()), rel=0.02)


def test_mixed_texts_hold_the_taken_words(mixed):
    rows, docs, _, got = mixed
    out = mixing.mixed_documents(docs)
    assert out.columns == docs.columns
    words = defaultdict(int)
    for r in out.collect():
        words[r.doc_id] += len((r.text or "").split())
    assert all(words[r.doc] == r.taken for r in got)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id int, text string, source string")
    assert mixing.mixed_documents(docs).count() == 0


def test_targets_with_several_sources_below_their_limit(spark):
    rng = random.Random(1)
    for n in (2, 7, 20):
        sizes = {f"s{i:02}": rng.randint(900, 1100) for i in range(n)}
        rows = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
        assert {r.source: r.target for r in rows} == pytest.approx(plain_targets(sizes))

"""Vector codes against plain loops over exact integers; all vectors are made up for the tests."""

import hashlib
import math
import random

import numpy as np
import pytest

from reelrank.llm import vector_codes as vc

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows, parts, entries, rounds):
    """Codes by comparing every part with every entry."""
    kept = [(i, [math.floor(4096 * float(np.float32(x))) for x in v], l) for i, v, l, _ in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    size = len(kept[0][1]) // parts if kept else 0
    cut = lambda v, p: v[p * size : (p + 1) * size]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    first = sorted(((i is None, i, v) for i, v, _ in kept), key=lambda r: (r[0], r[1] or 0, r[2]))[:entries]
    books = [[cut(v, p) for *_, v in first] for p in range(parts)]
    nearest = lambda v, p: min((far(cut(v, p), e), k) for k, e in enumerate(books[p]))
    for _ in range(rounds):
        for p in range(parts):
            owned = {}
            for _, v, _ in kept:
                owned.setdefault(nearest(v, p)[1], []).append(cut(v, p))
            for k, members in owned.items():
                books[p][k] = [sum(c) // len(members) for c in zip(*members)]
    found = [(i, l, [nearest(v, p) for p in range(parts)]) for i, v, l in kept]
    errors = {}
    for _, label, near in found:
        errors[label] = errors.get(label, 0) + sum(d for d, _ in near)
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return [(i, "".join(f"{k:02x}" for _, k in near), sum(d for d, _ in near), errors[l], digest) for i, l, near in found]


def made_up_vectors(count, coarse):
    draw = random.Random(count)
    number = (lambda: draw.randint(-2, 2) / 4) if coarse else (lambda: draw.gauss(0, 0.3))
    rows = [(i, [number() for _ in range(16)], draw.choice([1, 2, None]), "x") for i in range(count)]
    odd = [(900, None, 1, None), (901, [None] + [0.0] * 15, 1, ""), (902, [math.nan] * 16, 2, ""), (903, [math.inf] * 16, 2, "")]
    return rows + odd + rows[:3] + [(None, rows[0][1], 7, "y")]


@pytest.mark.parametrize("count, coarse, entries", [(9, False, 16), (200, False, 16), (150, True, 16), (300, True, 40)])
def test_codes_equal_comparing_with_every_entry(spark, count, coarse, entries):
    rows = made_up_vectors(count, coarse)
    got = vc.compressed(spark.createDataFrame(rows, SCHEMA).repartition(3), entries=entries, rounds=3)
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(plain_codes(rows, 8, entries, 3), key=str)


def test_tree_passes_over_groups_and_finds_the_first_nearest():
    draw = np.random.default_rng(5)
    centres = draw.integers(-9000, 9000, (6, 4))
    points = np.concatenate([centres[i % 6] + draw.integers(-2, 3, (1, 4)) for i in range(80)]).astype(float)
    queries = np.concatenate([points[:40], draw.integers(-9000, 9000, (400, 4))]).astype(float)
    tree, seen = vc.EntryTree(points), []
    inner = vc._squared
    try:
        vc._squared = lambda a, b: seen.append(len(a) * len(b)) or inner(a, b)
        found, far = tree.nearest(queries)
    finally:
        vc._squared = inner
    every = inner(queries, points)
    assert (found == every.argmin(axis=1)).all() and (far == every.min(axis=1)).all()
    assert sum(seen) < 0.6 * every.size


def test_decoded_vectors_are_as_far_off_as_stated(spark):
    rows = made_up_vectors(60, False)
    integers = vc.integer_vectors(spark.createDataFrame(rows, SCHEMA).where("vec_id < 60"))
    books = vc.learn_codebooks(integers)
    codes = vc.encode(integers, books)
    error = {r.vec_id: r.error for r in codes.collect()}
    whole = {r.vec_id: np.array(r["values"]) for r in integers.collect()}
    for row in vc.decode(codes, books).collect():
        assert ((np.array(row.vector) * 4096 - whole[row.vec_id]) ** 2).sum() == error[row.vec_id]


def test_empty_and_uneven_tables(spark):
    rows = made_up_vectors(4, False)
    assert vc.compressed(spark.createDataFrame(rows[4:6], SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="equal parts"):
        vc.compressed(spark.createDataFrame([rows[0], (5, [0.5] * 8, 1, "")], SCHEMA))

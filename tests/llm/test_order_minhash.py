import hashlib
import random

import numpy as np

from reelrank.llm import order_minhash as omh


def plain_groups(text, hash_of, count):
    """For each hash function, the ``count`` smallest occurrence-numbered k-mers in text order."""
    seen, kmers = {}, []
    for i in range(max(1, len(text) - omh.KMER + 1)):
        kmer = text[i : i + omh.KMER]
        kmers.append((kmer, seen.get(kmer, 0)))
        seen[kmer] = seen.get(kmer, 0) + 1
    return [sorted(sorted(range(len(kmers)), key=lambda i: hash_of(g, kmers[i]))[:count]) for g in range(omh.GROUPS)], kmers


def test_selection_equals_brute_force():
    rng = random.Random(3)
    for size in (9, 40, 3000):
        text = "".join(rng.choices("abc", k=size)) * 2
        hashes = omh._numbered_kmers(text)
        chosen, kmers = plain_groups(text, lambda g, k: 0, 1)
        assert len(hashes) == len(kmers) == len(set(hashes.tolist())) == len(set(kmers))
        group, place = omh._smallest(hashes.astype(np.uint32), omh.TUPLE)
        value = dict(zip(kmers, hashes.astype(np.uint32)))
        want, _ = plain_groups(text, lambda g, k: int(omh._FACTORS[g] * value[k]), omh.TUPLE)
        assert [sorted(place[group == g].tolist()) for g in range(omh.GROUPS)] == want


def near(a, b):
    return omh.likeness(omh.fingerprint(a), omh.fingerprint(b))


def test_likeness_follows_edits_and_order():
    rng = random.Random(5)
    text = "".join(rng.choices("abcdefgh ", k=4000))
    small = text[:2000] + "XY" + text[2010:]
    moved = "".join(text[i : i + 100] for i in rng.sample(range(0, 4000, 100), 40))
    other = "".join(rng.choices("abcdefgh ", k=4000))
    assert near(text, text) == near("", "") == near("é", "é") == 1
    assert near(text, small) > 0.9 > near(text, moved) > near(text, other)
    assert near("ab", "ac") < 0.1


def test_half_replaced_texts_over_several_ranges(spark, monkeypatch):
    monkeypatch.setattr(omh, "PART_DOCS", 7)
    rng = random.Random(8)
    texts = ["".join(rng.choices("añb 漢🙂", k=rng.choice([0, 1, 2, 9, 300]))) for _ in range(60)] + [None, "x" * 70000]
    rows = sorted(zip(rng.sample(range(-100, 900), len(texts)), texts))
    frame = spark.createDataFrame(rng.sample(rows, len(rows)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r for r in omh.half_replaced(frame).collect()}
    assert len(got) == len(rows)
    for (doc, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        text, following, row = text or "", following or "", got[doc]
        edited = text[: len(text) - len(text) // 2] + following[: len(text) // 2]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.fingerprint == omh.as_hex(omh.fingerprint(text))
        assert (row.near_edited, row.near_next) == (near(text, edited), near(text, following))


def test_odd_tables(spark):
    schema = "doc_id long, text string, near_next string"
    assert omh.half_replaced(spark.createDataFrame([], schema)).count() == 0
    assert omh.half_replaced(spark.createDataFrame([(1, "alone", "")], schema)).first().near_next == 1
    rows = [(None, "b", ""), (None, "a", ""), (2, "same", ""), (2, "same", "")]
    frame = spark.createDataFrame(rows, schema)
    assert sorted(r.n_chars for r in omh.half_replaced(frame).collect()) == [1, 1, 4, 4]
    assert omh.fingerprints(frame).distinct().count() == 3

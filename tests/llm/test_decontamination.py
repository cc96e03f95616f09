import hashlib
import random
import re

from reelrank.llm import decontamination as deco

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_report(doc, items):
    words, hit, found = plain_words(doc), set(), set()
    for item, text in items:
        own = plain_words(text)
        n = min(10, len(own))
        for i in range(len(own) - n + 1 if n else 0):
            for j in range(len(words) - n + 1):
                if words[j : j + n] == own[i : i + n]:
                    hit.update(range(j, j + n))
                    found.add(str(item))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(words), len(hit), len(found), digest, bool(hit)


def made_up_tables():
    """Invented documents, some holding invented benchmark passages."""
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choice(["the", "of", "Größe", "a1", "x", "cat", "dog", "sat"]) for _ in range(n))
    items = [(i, text(rng.choice([3, 12, 30]))) for i in range(12)] + [(12, None), (13, "?!"), (2, text(14)), (None, "a b")]
    docs = []
    for i in range(120):
        doc = text(rng.choice([0, 5, 80]))
        if i % 4 == 0:
            doc += "\n" + rng.choice(items[:12])[1].upper().replace(" ", ",- ") + ". " + text(9)
        docs.append((i, doc, 0))
    return docs + [(500, None, 0), (500, None, 0), (501, "Größe", 0)], items


def test_report_matches_brute_force_in_one_pass_or_many(spark, monkeypatch):
    docs, items = made_up_tables()
    frame = spark.createDataFrame(docs, "doc_id int, text string, spans int").repartition(3)
    bench = spark.createDataFrame(items, "item_id int, text string")
    usable = [(i, t) for i, t in items if i is not None]
    want = sorted((i, *plain_report(t, usable)) for i, t, _ in docs)
    assert sorted(map(tuple, deco.hit_report(deco.benchmark_hits(frame, bench)).collect())) == want
    assert len({w[4] for w in want}) > 5
    monkeypatch.setattr(deco, "BROADCAST_BYTES", 6000)
    assert sorted(map(tuple, deco.hit_report(deco.benchmark_hits(frame, bench)).collect())) == want


def test_removal_of_documents_and_of_spans(spark):
    docs, items = made_up_tables()
    long_items = [(i, t) for i, t in items if i is not None and len(plain_words(t)) >= 10]
    frame = spark.createDataFrame(docs, "doc_id int, text string, spans int")
    bench = spark.createDataFrame(long_items, "item_id int, text string")
    dirty = {i for i, t, _ in docs if plain_report(t, long_items)[4]}
    clean = deco.remove_contaminated(frame, bench).collect()
    assert sorted(map(str, clean)) == sorted(str(r) for r in frame.collect() if r.doc_id not in dirty)
    cut = deco.remove_contaminated(frame, bench, spans_only=True).collect()
    assert len(cut) == len(docs) and not any(plain_report(r.text, long_items)[4] for r in cut)
    assert {(r.doc_id, r.text) for r in clean} <= {(r.doc_id, r.text) for r in cut}


def test_items_without_an_id_count_as_benchmark_text(spark):
    docs = spark.createDataFrame([(1, "so the cat sat"), (2, "a dog ran")], "doc_id long, text string")
    bench = spark.createDataFrame([(None, "the cat sat")], "item_id long, text string")
    hits = {r.doc_id: ([tuple(s) for s in r.spans], r["items"]) for r in deco.benchmark_hits(docs, bench).collect()}
    assert hits == {1: ([(1, 4)], []), 2: ([], [])}
    assert [r.doc_id for r in deco.remove_contaminated(docs, bench).collect()] == [2]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id int, text string")
    none = spark.createDataFrame([], "item_id int, text string")
    assert deco.benchmark_hits(docs, none).first().items == []
    assert deco.remove_contaminated(docs, none).count() == 1
    assert deco.benchmark_hits(docs.limit(0), none).count() == 0

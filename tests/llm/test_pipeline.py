import os
import random

import corpus_pipeline

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def made_up_corpus(spark, folder):
    """Invented documents with copies, benchmark passages and shouted junk, and the tables that go with them."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 7)))
    item = " ".join(word() for _ in range(20))
    docs, junk, leaks = [], set(), set()
    for i in range(400):
        text = " ".join(word() for _ in range(80)) + "."
        if i % 5 == 1:
            text, _ = text.upper().replace(" ", "!! "), junk.add(i)
        elif i % 50 == 3:
            text, _ = f"{text} {item}", leaks.add(i)
        docs.append((i, text, "en", rng.choice(["a", "b", None]), len(text)))
    copies = [(1000 + i, *docs[i][1:]) for i in range(0, 400, 10)]
    docs += copies + [(2000, None, None, None, None), (2001, "", "en", "a", 0)]
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    write(docs, "doc_id long, text string, lang string, source string, n_chars long", "documents")
    write([(i, int(i not in junk), 0) for i in range(0, 400, 2)] + [(i, 0, 0) for i in junk], "doc_id long, quality int, toxic int", "labels")
    write([(1, item), (2, None)], "item_id long, text string", "benchmark")
    return {d[0] for d in docs}, junk, leaks, {c[0] for c in copies}


def test_each_stage_acts_on_what_the_one_before_kept(spark, scratch):
    every, junk, leaks, copies = made_up_corpus(spark, scratch)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
        assert docs.columns == COLUMNS
        kept.append({r.doc_id for r in docs.collect()})
    assert kept[0] == every - junk
    # Both texts without words have fingerprint zero.
    assert kept[1] == kept[0] - copies - {2001}
    assert kept[2] == kept[1] - leaks
    assert kept[3] <= kept[2] and len(kept[3]) > 0.8 * len(kept[2])
    out = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in out.collect()} == kept[3]

import random

import pytest
from pyspark.sql import functions as F

from reelrank.llm import quality

GOOD = "mark = 1"


def made_up_site_rows(rng):
    """Invented documents: good ones are prose, bad ones shout or repeat; one site is mostly bad."""
    rows = []
    for i in range(900):
        site, path = rng.choice([("hot", "a"), ("hot", "b"), ("bad", "a"), (None, None), (f"s{i}", "a")])
        good = rng.random() < (0.1 if site == "bad" else 0.9)
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.choice([8, 60, 200]))]
        text = " ".join(words) + "." if good else rng.choice([" ".join(words).upper() + "!!", " ".join(w for w in words for _ in range(9))])
        rows.append((i, text, site, path, int(good)))
    return rows


@pytest.fixture(scope="module")
def scored(spark):
    rows = made_up_site_rows(random.Random(7))
    more = [(2000, None, "hot", "a", None), (2001, "", "bad", "a", None), (None, "some plain words here.", "new", None, None)]
    docs = spark.createDataFrame(rows + more + more[:1], "doc_id long, text string, source string, lang string, evidence int")
    labels = spark.createDataFrame([(r[0], r[4]) for r in rows if r[0] % 2] + [(1, None), (None, 1)], "doc_id long, mark int")
    evidence = quality.learn(docs, labels, F.expr(GOOD))
    model = evidence, quality.base_rate(labels, F.expr(GOOD))
    return rows, docs, model, quality.quality(docs, *model).collect()


def test_held_out_documents_are_told_apart(scored):
    rows, _, _, got = scored
    good = {r[0]: r[4] for r in rows if r[0] % 2 == 0}
    right = [good[r.doc_id] == r.accepted for r in got if r.doc_id in good]
    assert sum(right) > 0.97 * len(right)


def test_sites_shape_what_the_text_leaves_open(scored):
    _, _, _, got = scored
    by = {r.doc_id: r for r in got}
    assert len(got) == 904 and by[2000].evidence == by[2001].evidence == 0
    assert by[2000].accepted and not by[2001].accepted
    assert by[2000].p_good == pytest.approx(by[2000].path_rate)


def test_rejected_documents_go_and_others_keep_their_columns(scored):
    _, docs, model, got = scored
    kept = quality.accepted_documents(docs, *model)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(r.doc_id) for r in got if r.accepted)


def test_rows_with_one_id_are_judged_apart(spark, scored):
    _, docs, model, _ = scored
    good, bad = "plain words in a row, as people write them.", "BUY BUY BUY NOW!! " * 30
    rows = spark.createDataFrame([(1, good, "hot", "a", 5), (1, bad, "hot", "a", 6)], docs.schema)
    assert [r.evidence for r in quality.accepted_documents(rows, *model).collect()] == [5]


def test_sparse_groups_are_drawn_to_their_parent(spark):
    rows = [("big", "a", 1.0)] * 50 + [("big", "b", 0.0)] * 50 + [("tiny", "a", 0.0)] + [("other", "a", 0.5)] * 100
    rates = {(r.site, r.path): r for r in quality.group_rates(spark.createDataFrame(rows, "site string, path string, v double"), "v").collect()}
    assert rates["tiny", "a"].site_rate > 0.2
    assert rates["big", "a"].site_rate == rates["big", "b"].site_rate == pytest.approx(0.5, abs=0.02)
    assert rates["big", "a"].strength < 10


def test_tables_without_rows_or_with_one_class(spark):
    docs = spark.createDataFrame([(1, "words", "s", "p")], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, mark int")
    for d, l in ((docs, labels), (docs, labels.limit(0)), (docs.limit(0), labels)):
        found = quality.quality(d, quality.learn(d, l, F.expr(GOOD)), quality.base_rate(l, F.expr(GOOD))).collect()
        assert all(r.evidence == 0 and r.accepted for r in found) and len(found) == d.count()

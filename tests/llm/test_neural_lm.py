import math
import random
from collections import Counter

import numpy as np
import pytest

from reelrank.llm import neural_lm as lm

SCHEMA = "doc_id long, text string, score string"


def made_up_texts(rng, count):
    """Invented sentences in two invented languages, whose words seldom meet."""
    kinds = [[a + "".join(rng.choices(b, k=3)) for _ in range(300)] for a, b in (("x", "abc"), ("y", "def"))]
    rows = []
    for i in range(count):
        words = rng.choice(kinds)
        rows.append((i, " \n".join(words[int(len(words) * rng.random() ** 3)].capitalize() for _ in range(rng.choice([1, 30, 90]))), ""))
    return rows


@pytest.fixture
def small(monkeypatch):
    monkeypatch.setattr(lm, "WORDS", 20)
    monkeypatch.setattr(lm, "ENDINGS", 10)
    monkeypatch.setattr(lm, "BROADCAST_WORDS", 40)


def test_scores(spark, small):
    rows = made_up_texts(random.Random(1), 400) + [(900, None, ""), (901, "", ""), (902, "unseen " * 50, ""), (None, "a", ""), (None, "a", "")]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    model = lm.learn(frame.where("doc_id % 4 > 0 and doc_id < 900"))
    got = lm.score(frame, model).collect()
    tokens = lambda text: [*(text or "").lower().split(), None]
    counts = Counter(w for i, t, _ in rows if i is not None and i < 900 and i % 4 for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    assert (model.vocabulary.tokens, model.vocabulary.words) == (total, distinct)
    base = lambda text: sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens(text))
    want = sorted((i or -1, len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), round(base(t), 6)) for i, t, _ in rows)
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == want
    held_out = [r for r in got if r.doc_id is not None and r.doc_id < 900 and r.doc_id % 4 == 0]
    assert sum(r.score for r in held_out) > 0.95 * sum(r.base_score for r in held_out)


def test_probabilities_add_up_to_one(spark, small):
    model = lm.learn(spark.createDataFrame(made_up_texts(random.Random(2), 200), SCHEMA))
    assert np.allclose((10.0 ** model.after).sum(axis=1), 1, atol=1e-4)
    words = {r.word: r for r in model.counts.collect()}
    # After the start, every seen word and, for each output with several words, all unseen ones there should be.
    texts = [t for _, t, _ in made_up_texts(random.Random(2), 200)]
    distinct = sorted({w for t in texts for w in t.lower().split()})
    assert len(distinct) == len(words)
    unseen = {}
    for i in range(200_000):
        word = f"{i:x}"
        unseen.setdefault(model.vocabulary.endings.get(lm._ending(word.encode()), lm._OTHER), word)
    probes = [*distinct, unseen[lm._OTHER]]
    frame = spark.createDataFrame([(i, w, "") for i, w in enumerate(probes)], SCHEMA)
    index = lm.WordIndex(model.vocabulary)
    (places,) = index.places([[w.encode() for w in probes]])
    to_end = model.after[index.outputs[places], lm._END]
    v = model.vocabulary
    alike = lambda i: v.class_unseen[lm._OTHER] if i == len(distinct) else 1
    chance = sum(alike(r.doc_id) * 10 ** (r.score - to_end[r.doc_id]) for r in lm.score(frame, model).collect())
    for output in v.endings.values():
        chance += 10 ** model.after[lm._END, output] * (v.class_words[output] * v.class_discount[output] + 1) / (v.class_tokens[output] + 1)
    assert chance + 10 ** model.after[lm._END, lm._END] == pytest.approx(1, abs=1e-3)


def test_random_letters_are_less_likely_than_held_out_texts(spark, monkeypatch):
    """Invented words, most of them rare, against random letters with the same endings."""
    monkeypatch.setattr(lm, "WORDS", 50)
    monkeypatch.setattr(lm, "ENDINGS", 20)
    rng = random.Random(8)
    stems = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 5))) for _ in range(1500)]
    text = lambda word: " ".join(word() + rng.choice(["ing", "ent", "tion"]) for _ in range(60))
    known = lambda: stems[int(len(stems) * rng.random() ** 5)]
    rows = [(i, text(known), "") for i in range(300)]
    rows += [(1000 + i, text(lambda: "".join(rng.choices("qxzjkvw", k=rng.randint(2, 5)))), "") for i in range(50)]
    frame = spark.createDataFrame(rows, SCHEMA)
    model = lm.learn(frame.where("doc_id < 250"))
    per_token = {r.doc_id: r.score / r.n_tokens for r in lm.score(frame.where("doc_id >= 250"), model).collect()}
    assert max(s for i, s in per_token.items() if i >= 1000) < min(s for i, s in per_token.items() if i < 1000) - 0.3


def test_fit_recovers_neighbours():
    rng = np.random.default_rng(3)
    true = rng.dirichlet(np.full(12, 0.3), 12)
    after = np.exp(lm.fit(np.round(true * 1e5), steps=800))
    assert np.abs(after - true).sum(axis=1).mean() < 0.1


def test_nothing_to_learn_from(spark, small):
    none = spark.createDataFrame([], SCHEMA)
    model = lm.learn(none)
    assert lm.score(none, model).count() == 0
    row = lm.score(spark.createDataFrame([(1, "a b", "")], SCHEMA), model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0) and row.score < 0

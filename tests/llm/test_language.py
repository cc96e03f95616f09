import random

import numpy as np

from reelrank.llm import language


def made_up_texts(languages, count, rng):
    """Invented languages, each with syllables of its own."""
    rows = []
    for name, syllables in languages.items():
        for _ in range(count):
            words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.choice([2, 3, 40]))]
            rows.append((" ".join(words).capitalize(), name))
    rng.shuffle(rows)
    return [(i, text, lang, 0) for i, (text, lang) in enumerate(rows)]


def languages(n, rng):
    return {f"l{i}": ["".join(rng.choices("abcdefghijklmnoprstuvzäéñß", k=3)) for _ in range(12)] for i in range(n)}


SCHEMA = "doc_id long, text string, lang string, score int"


def test_held_out_accuracy_with_few_and_many_languages(spark):
    rng = random.Random(6)
    for n in (2, 9):
        rows = made_up_texts(languages(n, rng), 90, rng)
        frame = spark.createDataFrame(rows, SCHEMA)
        model = language.learn(frame.where("doc_id % 3 > 0"))
        got = language.identify(frame.where("doc_id % 3 = 0"), model).collect()
        right = {i: lang for i, _, lang, _ in rows}
        assert np.mean([right[r.doc_id] == r.lang_pred for r in got]) > 0.95
        assert all(0 <= r.score <= 1 for r in got)


def test_rows_without_letters_and_tables_without_languages(spark):
    rows = [(1, None, "a", 0), (2, "", None, 0), (3, "12 ²½ ?!", "a", 0), (None, "word", "a", 0), (5, "word", None, 0), (5, "é", None, 0)]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = language.identify(frame, language.learn(frame)).collect()
    assert sorted((r.doc_id or 0, r.lang_pred) for r in got) == [(0, "a"), (1, "und"), (2, "und"), (3, "und"), (5, "a"), (5, "a")]
    nothing = language.learn(frame.where("lang is null"))
    assert {r.lang_pred for r in language.identify(frame, nothing).collect()} == {"und"}
    assert language.identify(frame.limit(0), nothing).count() == 0


def test_no_language_is_left_out(spark, monkeypatch):
    rows = [(i, f"word {i}", f"l{i % 1005}", 0) for i in range(1300)]
    monkeypatch.setattr(language, "ALL_SAMPLE_DOCS", 1005)
    assert len(language.learn(spark.createDataFrame(rows, SCHEMA)).languages) == 1005


def test_codewords_differ_in_several_bits():
    for n in (3, 4, 5, 12, 40):
        words = language.codewords(n)
        apart = (words[:, None] != words[None]).sum(axis=2) + 99 * np.eye(n)
        assert apart.min() >= 2
        assert 0 < words.mean() < 1

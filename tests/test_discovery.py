"""Movies liked together, alerts, audiences and title search against plain loops; all rows are made up for the tests."""

import collections
import datetime as dt
import itertools
import math
import random
import re

import numpy as np
import pytest

from reelrank.operators import history as hi
from reelrank.operators import titles as ti

START = dt.date(2024, 1, 1)


@pytest.mark.parametrize("busy", [0, 3, 10**6])
def test_history_of_busy_and_other_users_and_movies(spark, monkeypatch, busy):
    """Made-up ratings, many at the same time or of the same pair, against a count of what each one could see."""
    monkeypatch.setattr(hi, "BUSY", busy)
    rng, start = random.Random(3), dt.datetime(2024, 1, 1)
    seen = {(rng.randint(1, 6), rng.randint(1, 5) ** 2, start + dt.timedelta(hours=8 * rng.randint(0, 9))): rng.randint(1, 10) / 2 for _ in range(70)}
    events = spark.createDataFrame([(u, m, r, at) for (u, m, at), r in seen.items()], "userId long, movieId long, rating double, rated_at timestamp_ltz")

    def known(side, key, at):
        latest = {(u, m): r for (u, m, t), r in sorted(seen.items(), key=lambda x: x[0][2]) if (u, m)[side] == key and t < at}
        return len(latest), sum(latest.values()) / len(latest) if latest else None

    want = {(u, m, at): (r, *known(0, u, at), *known(1, m, at)) for (u, m, at), r in seen.items()}
    assert {tuple(r[:3]): tuple(r[3:]) for r in hi.ratings_with_history(events).collect()} == want


def test_alerts(spark):
    draw = random.Random(4)
    value = lambda: draw.choice([None, float("nan"), 1.0, 2.0, 4.0, 8.0, 9.0, 33.0, 0.0])
    rows = [(i, START + dt.timedelta(draw.randrange(40)), draw.randrange(12), value()) for i in range(300)]
    days = {}
    for change, day, release, p in sorted(rows):
        days[release, day] = p
    want, low, high = set(), {}, {}
    for (release, day), p in sorted(days.items()):
        if p is None or p != p:
            continue
        a, b = low.get(release, p), high.get(release, p)
        rise, fall = p > a and p >= 4 * a, p < b and 4 * p <= b
        if rise or fall:
            want.add((release, day, "rise" if rise else "fall", p, a if rise else b))
            a = b = p
        low[release], high[release] = min(a, p), max(b, p)
    got = hi.popularity_alerts(spark.createDataFrame(rows, "change_id long, changed_on date, id long, popularity double"))
    assert {tuple(r) for r in got.collect()} == want and len(want) > 20


def test_audiences_of_any_range(spark):
    draw = random.Random(5)
    day = lambda: draw.choice([0, 1, 2, 3, 9, 10, 11, 40, 41, 80, 300, 301])
    rows = [(int(3000 * draw.random() ** 2), draw.randrange(15), draw.choice([None, 9.0, 3.0, 4.0]), day()) for _ in range(20_000)]
    at = lambda d: dt.datetime(2024, 1, 1, 12) + dt.timedelta(d)
    frame = spark.createDataFrame([(u, m, r, at(d)) for u, m, r, d in rows], "userId long, movieId long, rating double, rated_at timestamp")
    got = hi.audience_by_range(hi.daily_audience(frame), (1, 2, 7, 30, 45, 365)).collect()
    valid = [(u, m, d) for u, m, r, d in rows if r in (3.0, 4.0)]
    ends = {d for _, _, d in valid}
    assert {((r.last_day - START).days, r.days) for r in got} == set(itertools.product(ends, (1, 2, 7, 30, 45, 365)))
    for r in got:
        last = (r.last_day - START).days
        inside = [(u, m) for u, m, d in valid if last - r.days < d <= last]
        assert r.users == pytest.approx(len({u for u, _ in inside}), rel=0.05)
        assert r.movies == len({m for _, m in inside})


def test_title_search_skips_no_title_that_belongs_in_a_list(spark):
    """Every telling word matters: lists equal those from scoring all titles, for frequent words alone too."""
    draw = random.Random(6)
    words = ["the", "of", *(f"w{i}" for i in range(30)), "Ünder", "東京"]
    title = lambda: " ".join(words[int(len(words) * draw.random() ** 3)] for _ in range(draw.choice([1, 2, 3, 5, 9])))
    movies = [(i, title().title()) for i in range(300)] + [(900, ""), (901, "!?"), (902, None)]
    queries = [*{title() for _ in range(80)}, "the", "The of", "OF the", "of, w29 the", "unknown", "unknown the", "", "?!", None, "the"]
    split = lambda text: re.findall(r"\w+", (text or "").lower())
    held = {m: collections.Counter(split(t)) for m, t in movies}
    sizes = [sum(h.values()) for m, h in held.items() if m != 902]
    df = collections.Counter(w for h in held.values() for w in h)
    mean = sum(sizes) / len(sizes)
    want = {}
    for query in {q for q in queries if q}:
        found = []
        for movie, counts in held.items():
            size, score = sum(counts.values()), 0.0
            for w in set(split(query)) & set(counts):
                rarity = math.log(1 + (len(movies) - df[w] + 0.5) / (df[w] + 0.5))
                score += rarity * 2.2 * counts[w] / (counts[w] + 1.2 * (0.25 + 0.75 * size / mean))
            if score:
                found.append((-round(score, 6), movie))
        want |= {(query, n): movie for n, (_, movie) in enumerate(sorted(found)[:4], 1)}
    frame = spark.createDataFrame([(q,) for q in queries], "query_title string")
    catalogue = spark.createDataFrame(movies, "movieId long, title string")
    got = ti.search_titles(frame, catalogue, 4).collect()
    assert {(r.query_title, r.rank): r.movieId for r in got} == want
    assert len(got) == len(want) and ti.search_titles(frame, catalogue.limit(0)).count() == 0
    telling = ti.telling_words(spark.createDataFrame([("of the w29",)], "words string"), ti.word_weights(catalogue), 1).first().telling
    assert "w29" in telling and "the" not in telling


def test_title_search_in_several_parts_finds_the_same(spark, monkeypatch):
    draw = random.Random(8)
    title = lambda: " ".join(f"w{int(20 * draw.random() ** 2)}" for _ in range(draw.choice([1, 2, 4])))
    catalogue = spark.createDataFrame([(i, title()) for i in range(400)], "movieId long, title string")
    wanted = spark.createDataFrame([(title(),) for _ in range(50)], "query_title string")
    whole = {tuple(r) for r in ti.search_titles(wanted, catalogue, 6).collect()}
    monkeypatch.setattr(ti, "INDEX_BYTES", 4000)
    assert {tuple(r) for r in ti.search_titles(wanted, catalogue, 6).collect()} == whole and whole

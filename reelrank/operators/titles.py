"""Catalogue titles for requests that name none exactly: the nearest spelling, or the most words in common.

Two texts within ``d`` edits share at least one of ``d + 1`` equal parts of
either, moved by at most ``d`` characters. Joining on those parts finds every
near pair without comparing each title with the whole catalogue.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank import session
from reelrank.functions.scoring import rank_key

# Ship this module's task code with the job, so executors need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_EDITS = 2


def compared_form(title: Column) -> Column:
    """The title as it is compared: in lower case, without white space at its ends."""
    return F.regexp_replace(F.lower(title), r"(?U)^\s+|\s+$", "")


def _start(part: Column, length: Column, parts: int) -> Column:
    return F.floor(part * length / parts).cast("int")


def suggest_titles(wanted: DataFrame, movies: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """``query_title, movieId, title, distance, requests``: the nearest movie of each unmatched title.

    ``wanted`` has one ``query_title`` for each request; nulls and titles that
    some movie has exactly are left out, as are those with no movie within
    ``max_edits`` insertions, deletions or replacements of a character. Ties go
    to the lowest movie id.

    A title has dozens of parts to look for, far more than its own size lets
    Spark expect. So titles are dealt out to all tasks before they are cut up,
    and their parts are never sent to every task.
    """
    parts = max_edits + 1
    asked = (
        wanted.where(F.col("query_title").isNotNull())
        .groupBy("query_title").agg(F.count(F.lit(1)).alias("requests"))
        .join(movies.select(F.col("title").alias("query_title")), "query_title", "left_anti")
        .withColumn("form", compared_form(F.col("query_title")))
    )
    catalogue = movies.groupBy(compared_form(F.col("title")).alias("near")).agg(F.min(F.struct("movieId", "title")).alias("movie"))
    size = F.length("near")
    keyed = catalogue.select("near", "movie", size.alias("length"), F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("part"))
    begin, end = _start(F.col("part"), F.col("length"), parts), _start(F.col("part") + 1, F.col("length"), parts)
    keyed = keyed.withColumn("piece", F.substring("near", begin + 1, end - begin))

    own = F.length("form")
    starts = F.filter(F.sequence(begin - max_edits, begin + max_edits), lambda start: start >= 0)
    piece = lambda start: F.substring(F.col("form"), start + 1, end - begin)
    around = (
        asked.select("form").repartition(wanted.sparkSession.sparkContext.defaultParallelism, "form").distinct()
        .select("form", F.explode(F.sequence(F.greatest(own - max_edits, F.lit(0)), own + max_edits)).alias("length"))
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("part"))
        .select("form", "length", "part", F.explode(F.array_distinct(F.transform(starts, piece))).alias("piece"))
    )
    distance = F.levenshtein("form", "near", max_edits)
    nearest = (
        around.hint("merge").join(keyed, ["length", "part", "piece"])
        .withColumn("distance", distance).where(F.col("distance") >= 0)
        .groupBy("form").agg(F.min(F.struct("distance", "movie")).alias("best"))
    )
    return asked.join(nearest, "form").select("query_title", "best.movie.movieId", "best.movie.title", "best.distance", "requests")


def _words(text: Column) -> Column:
    """Runs of letters, marks and numbers of any script, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))


#: Scores are told apart by six decimals; bounds leave more room than that.
_ROOM = 1e-5
#: Bytes of the index that every task gets at once, and of a word of a title in it.
INDEX_BYTES, _ENTRY_BYTES = 64 << 20, 12


def search_titles(wanted: DataFrame, movies: DataFrame, k: int = 15) -> DataFrame:
    """``query_title, rank, movieId, title, score``: the ``k`` titles that share the most telling words with each query.

    ``wanted`` has a ``query_title``; nulls are left out and repeats count
    once. Scores are BM25 over the words of all titles, ranked by the score
    rounded to six decimals, then by movie id. Queries with the same words are
    searched once.

    Every task looks its queries' words up in an index of the titles; large
    catalogues are searched in several parts. Only titles that hold one of a
    query's telling words (see ``telling_words``) are ranked, so words like
    "the" don't bring half the catalogue with them.
    """
    asked = wanted.where("query_title is not null").distinct().withColumn("words", F.array_sort(F.array_distinct(_words(F.col("query_title")))))
    asked = asked.select("query_title", F.array_join("words", " ").alias("words")).where("words <> ''")
    weights = session.scratch_table(word_weights(movies), "search_titles")
    telling = session.scratch_table(telling_words(asked.select("words").distinct(), weights, k), "search_titles")
    parts = max(1, -(-weights.count() * _ENTRY_BYTES // INDEX_BYTES))
    found = [_best_titles(telling, weights.where(F.pmod(F.xxhash64("movieId"), F.lit(parts)) == part), k) for part in range(parts)]
    order = Window.partitionBy("words").orderBy(rank_key(F.col("score")).desc(), "movieId")
    best = functools.reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return asked.join(best, "words").join(movies.select("movieId", "title"), "movieId").select("query_title", "rank", "movieId", "title", "score")


def _best_titles(telling: DataFrame, weights: DataFrame, k: int) -> DataFrame:
    """``words, movieId, score``: the movies in ``weights`` that can be among the ``k`` best of each query."""
    context = telling.sparkSession.sparkContext
    table = weights.toArrow().sort_by([("word", "ascending"), ("movieId", "ascending")])
    words = table["word"].combine_chunks().dictionary_encode()
    movies, places = np.unique(table["movieId"].to_numpy(), return_inverse=True)
    ends = np.cumsum(np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))).tolist()
    held = dict(zip(words.dictionary.to_pylist(), map(slice, [0, *ends], ends)))
    shared = context.broadcast((movies, held, places.astype(np.int32), table["weight"].to_numpy()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        movies, held, places, weights = shared.value
        scores = np.zeros(len(movies))
        for batch in batches:
            queries, found = batch.column(0).to_pylist(), [(np.zeros(0, np.int64), np.zeros(0))]
            for query, most in zip(queries, batch.column(1).to_pylist()):
                for own in (held[w] for w in query.split(" ") if w in held):
                    scores[places[own]] += weights[own]
                met = [places[held[w]] for w in most if w in held]
                near = _highest(np.concatenate(met), scores, k, len(met)) if met else np.zeros(0, np.int64)
                found.append((movies[near], scores[near]))
                scores[:] = 0.0
            of = np.repeat(np.arange(len(queries)), [len(ids) for ids, _ in found[1:]])
            ids, best = map(np.concatenate, zip(*found))
            yield pa.record_batch([batch.column(0).take(pa.array(of)), pa.array(ids), pa.array(best)], names=["words", "movieId", "score"])

    queries = telling.repartition(4 * context.defaultParallelism, "words")
    return queries.mapInArrow(search, "words string, movieId long, score double")


def _highest(met: np.ndarray, scores: np.ndarray, k: int, times: int) -> np.ndarray:
    """Which of the titles ``met``, each up to so many ``times``, can be among the ``k`` best once scores are rounded."""
    own, enough = scores[met], min(len(met), k * times)
    near = np.unique(met[own >= np.partition(own, -enough)[-enough] - _ROOM])
    near = near[np.lexsort((near, -scores[near]))]
    own = scores[near]
    near, own = near[own >= own[min(k, len(own)) - 1] - _ROOM], own[own >= own[min(k, len(own)) - 1] - _ROOM]
    # Of equal scores only the lowest ids count.
    return near[np.arange(len(own)) - np.searchsorted(-own, -own) < k]


def word_weights(movies: DataFrame) -> DataFrame:
    """``movieId, word, weight``: what each distinct word of each title adds to the score of a query that has it."""
    titles = movies.select("movieId", _words(F.col("title")).alias("words")).withColumn("length", F.size("words"))
    n, mean = titles.agg(F.count(F.lit(1)), F.avg("length")).first()
    postings = titles.select("movieId", "length", F.explode("words").alias("word")).groupBy("movieId", "length", "word").agg(F.count(F.lit(1)).alias("tf"))
    holding = postings.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    rarity = F.log(1 + (n - F.col("df") + 0.5) / (F.col("df") + 0.5))
    often = 2.2 * F.col("tf") / (F.col("tf") + 1.2 * (0.25 + 0.75 * F.col("length") / (mean or 1.0)))
    return postings.join(holding, "word").select("movieId", "word", (rarity * often).alias("weight"))


def telling_words(queries: DataFrame, weights: DataFrame, k: int) -> DataFrame:
    """``words, telling``: those words of each query of which every one of its ``k`` best titles has at least one.

    ``words`` has a query's distinct words with spaces between them.

    The ``k``-th highest weight of any word is a score that ``k`` titles reach.
    The lightest words of a query whose highest weights together stay below
    that can't lift a title into its list by themselves; the others are telling.
    """
    heaviest = Window.partitionBy("word").orderBy(F.desc("weight"))
    bounds = (
        weights.select("word", "weight", F.row_number().over(heaviest).alias("place")).where(F.col("place") <= k)
        .groupBy("word").agg(F.max("weight").alias("most"), F.max(F.when(F.col("place") == k, F.col("weight"))).alias("reached"))
    )
    lighter = Window.partitionBy("words").orderBy("most", "word").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tasks = queries.sparkSession.sparkContext.defaultParallelism
    return (
        queries.select("words", F.explode(F.split("words", " ")).alias("word")).join(bounds, "word").repartition(tasks, "words")
        .select("words", "word", F.sum("most").over(lighter).alias("together"), F.max("reached").over(Window.partitionBy("words")).alias("needed"))
        .where(F.col("together") >= F.coalesce("needed", F.lit(0.0)) - _ROOM)
        .groupBy("words").agg(F.collect_list("word").alias("telling"))
    )

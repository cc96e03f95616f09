"""Mixing sources to target weights by Sainte-Laguë apportionment.

Each source's documents, in a seeded random order, form one long run of words
that is cut into blocks of equal size. Blocks are seats: the Sainte-Laguë
method (highest quotients ``weight / (2 * seats + 1)``) gives every source a
whole number of blocks of the mix, and again every shard of a source its part
of them. A shard with more seats than blocks gives whole passes over its
blocks first, and the rest by a seeded choice among them.

Everything here is DataFrame work without Python tasks. Shards bound the
ordered part, so that a source with a third of all documents is as spread out
as the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank import session

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a multiple of all words, and of a source as a multiple of its own.
MIX_SHARE, MAX_REPEATS = 1.5, 2
BLOCK_WORDS = 128
#: The size of a shard, in words and in documents.
SHARD_WORDS, SHARD_DOCS = 1 << 20, 1 << 14
SEED = 42

#: ASCII white space and everything else, as regular expressions.
_SPACE, _BLACK = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_BLACK + "+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, mix_share: float = MIX_SHARE, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Words each source should give, from ``source, size`` rows.

    Sources in code-point order, null last, take the ``weights`` in turn and
    share ``mix_share`` times all words. No target exceeds ``max_repeats``
    times its source's words; what is above is shared again by weight until
    nothing is. Returns ``source, source_size, docs, target``.

    With the limit of a source at ``max_repeats * size``, all targets are
    ``min(limit, level * weight)`` for one common level. Sources are filled up
    in order of ``limit / weight``; the level is what the first one that is not
    filled gets per weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double")
    limit = F.col("source_size") * float(max_repeats)
    ranked = totals.withColumn("weight", weight).withColumn("limit", limit)
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * mix_share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", left / weight_left)
    level = F.max(F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    target = F.coalesce(F.least("limit", level * F.col("weight")), F.col("limit"))
    return levels.select("source", "source_size", "docs", target.alias("target"))


def apportion(parties: DataFrame, seats: Column, weight: str, within: tuple[str, ...], key: tuple[str, ...]) -> DataFrame:
    """Add ``quota``: whole seats by the Sainte-Laguë method, for each group of the columns ``within``.

    ``seats`` is the number to give out in a group, the same in all its rows.
    Ties go to the lower ``key``. A group without any weight gets no seats.

    Rounding ``weight / divisor`` with a divisor of the mean weight of a seat
    gives each party its seats but for a few. Only quotients near that divisor
    can still change hands, so only those are ranked.
    """
    group = Window.partitionBy(*within)
    share = F.col(weight) / F.nullif(F.sum(weight).over(group), F.lit(0))
    counted = parties.withColumn("_seats", seats.cast("long")).withColumn("_share", F.coalesce(share, F.lit(0.0)))
    # A change of the divisor that moves all parties together by n seats moves
    # one party by its share of n and one more at most.
    reach = F.ceil(F.col("_share") * F.count("*").over(group) * 2).cast("long") + 2
    middle = F.floor(F.col("_share") * F.col("_seats") + 0.5).cast("long")
    sure = F.greatest(F.lit(0).cast("long"), middle - reach)
    near = counted.withColumn("_sure", sure).withColumn("_last", middle + reach)
    near = near.withColumn("_open", F.col("_seats") - F.sum("_sure").over(group))
    asked = near.withColumn("_seat", F.explode(F.sequence("_sure", "_last")))
    order = group.orderBy((F.col("_share") / (2 * F.col("_seat") + 1)).desc(), *(F.col(k).asc_nulls_last() for k in key))
    won = (F.row_number().over(order) <= F.col("_open")) & (F.col("_share") > 0)
    names = parties.columns
    return (
        asked.withColumn("_won", won.cast("long"))
        .groupBy(*names)
        .agg((F.first("_sure") + F.sum("_won")).alias("quota"))
    )


def mix(
    sized: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    mix_share: float = MIX_SHARE,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """What the mix takes of every document.

    ``sized`` has the columns of ``sized_documents``. Returns them with
    ``source_size`` and ``target`` (words of the document's source, and those
    it should give), ``passes`` (how often the whole document is taken),
    ``pieces`` (word positions ``[start, end)`` taken once more) and ``taken``
    (all words taken). No document gives more than ``max_repeats`` times its
    words. A document without words gives none, and a null source is a source
    like any other. The same rows and seed give the same mix in any order.
    """
    narrow = session.scratch_table(sized.select("key", "source", "size"), "mixing")
    targets = session.scratch_table(source_targets(narrow, weights, mix_share, max_repeats), "mixing")
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words)
    sources = session.scratch_table(
        apportion(targets, blocks, "target", (), ("source",)).withColumn(
            "shards", F.ceil(F.greatest(F.col("source_size") / SHARD_WORDS, F.col("docs") / SHARD_DOCS, F.lit(1)))
        ),
        "mixing",
    )
    shards = (
        _in_shards(narrow, sources, seed)
        .groupBy("source", "shard", "quota")
        .agg(F.sum("size").alias("shard_size"))
        .withColumnRenamed("quota", "source_quota")
    )
    n_blocks = F.greatest(F.lit(1), F.round(F.col("shard_size") / block_words)).cast("long")
    shards = session.scratch_table(
        apportion(shards, F.col("source_quota"), "shard_size", ("source",), ("shard",))
        .withColumn("blocks", n_blocks)
        .withColumn("quota", F.least("quota", F.col("blocks") * max_repeats))
        .select(F.col("source").alias("of"), F.col("shard").alias("nr"), "shard_size", "blocks", "quota"),
        "mixing",
    )
    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64("key", F.lit(seed)), "key", "size")
    placed = (
        _in_shards(sized, sources.drop("quota"), seed)
        .withColumn("end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("start", F.col("end") - F.col("size"))
    )
    joined = placed.join(shards, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("nr")))
    taken = F.col("passes") * F.col("size") + F.aggregate(
        "pieces", F.lit(0).cast("long"), lambda total, p: total + p["end"] - p["start"]
    )
    return (
        joined.withColumn("passes", F.expr("quota div blocks"))
        .withColumn("pieces", _chosen_pieces(seed))
        .select(*sized.columns, "source_size", "target", "passes", "pieces", taken.alias("taken"))
    )


def _in_shards(rows: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """``rows`` with their source's columns and a shard drawn by the document's key."""
    of_source = sources.withColumnRenamed("source", "of").drop("docs")
    joined = rows.join(of_source, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    return joined.withColumn("shard", F.pmod(F.xxhash64("key", F.lit(seed + 1)), F.col("shards")))


def _chosen_pieces(seed: int) -> Column:
    """The parts of the document at ``[start, end)`` of its shard that lie in chosen blocks.

    Block ``b`` of ``blocks`` starts at word ``floor(b * shard_size / blocks)``.
    The ``quota % blocks`` extra blocks are chosen by a seeded permutation:
    multiplying by a prime above the number of blocks reorders them all.
    """
    at = lambda b: F.floor(b * F.col("shard_size") / F.col("blocks"))
    block_of = lambda word: F.expr(f"(({word}) * blocks + blocks - 1) div shard_size")
    offset = F.xxhash64("source", "shard", F.lit(seed + 2)) % F.col("blocks")
    chosen = lambda b: F.pmod(b * 2654435761 + offset, F.col("blocks")) < F.expr("quota % blocks")
    piece = lambda b: F.struct(
        (F.greatest(at(b), F.col("start")) - F.col("start")).cast("long").alias("start"),
        (F.least(at(b + 1), F.col("end")) - F.col("start")).cast("long").alias("end"),
    )
    blocks = F.filter(F.sequence(block_of("start"), block_of("end - 1")), chosen)
    none = F.expr("cast(array() as array<struct<start:bigint, end:bigint>>)")
    return F.when(F.col("size") > 0, F.transform(blocks, piece)).otherwise(none)


def sized_documents(docs: DataFrame, key: Column, text: Column, source: Column, doc: Column) -> DataFrame:
    """``doc, key, source, size``: what ``mix`` needs of each document, ``doc`` being carried along."""
    return docs.select(
        doc.alias("doc"), key.cast("string").alias("key"), source.cast("string").alias("source"),
        word_count(text).alias("size"),
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **how) -> DataFrame:
    """The mix itself: rows of ``docs``, one for each time a text is taken.

    A text taken as a whole is repeated unchanged. When only some of its
    blocks are taken once more, a further row holds their words, joined by
    line breaks. ``how`` is passed to ``mix``.
    """
    every = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    taken = mix(sized_documents(docs, F.col(id_col), F.col(text_col), F.col(source_col), every), **how)
    words = F.split(F.regexp_replace(F.col("doc")[text_col], f"^{_SPACE}+", ""), f"(?<={_SPACE})(?={_BLACK})")
    part = F.array_join(
        F.transform("pieces", lambda p: F.array_join(F.slice(words, p["start"].cast("int") + 1, (p["end"] - p["start"]).cast("int")), "")),
        "\n",
    )
    extra = F.col("taken") - F.col("passes") * F.col("size")
    whole = F.array_repeat(F.col("doc")[text_col], (F.col("passes") + ((extra > 0) & (extra == F.col("size"))).cast("long")).cast("int"))
    texts = F.when((extra > 0) & (extra < F.col("size")), F.concat(whole, F.array(part))).otherwise(whole)
    return taken.select("doc", F.explode(texts).alias("mixed")).select(
        *(F.col("mixed").alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns)
    )

"""Mixing sources to target weights by drawing fixed-length token blocks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.functions.lineage import spread
from wakeline.llm.tables import store, with_running_totals, word_count
from wakeline.sources.tables import read_table

#: Shares of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: Words in a block. A source's words miss its target by about half a block at most.
BLOCK_WORDS = 64
BLOCKS_PER_SHARD = 4096
#: Slots generated from one row, so that no array grows with a source.
_RUN = 4096


def permuted(index: Column, size: Column, *key: Column, rounds: int = 16) -> Column:
    """Where a pseudorandom permutation of 0 .. ``size``-1 chosen by ``key`` sends ``index``.

    A swap-or-not shuffle (Hoang, Morris and Rogaway, 2012): each round pairs
    the positions up and swaps a pair or not by one hashed bit. It is a
    permutation for every size and needs neither a table nor a sort.
    """

    def swap_or_not(x: Column, r: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*key, r), size) - x, size)
        coin = F.xxhash64(*key, r, F.greatest(x, partner)).bitwiseAND(F.lit(1))
        return F.when(coin == 1, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index.cast("long"), swap_or_not)


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Target words of each source, from one row ``source, source_size`` for each.

    Sources ordered by code point, null last, take the weights in turn. All
    targets together equal all sizes. A target stops at ``max_repeats`` times
    its source's size and the rest is shared again by weight: with sources
    ordered by how soon they reach their cap, the final words per unit of
    weight is the largest value of "words left / weight left" along the way.
    """
    everything = Window.partitionBy(F.lit(0))
    name_order = Window.orderBy(F.col("source").asc_nulls_last())
    numbered = sizes.withColumn("source_no", F.row_number().over(name_order) - 1).withColumns(
        {
            "weight": F.element_at(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights) + 1),
            "cap": F.col("source_size") * max_repeats,
        }
    )
    by_cap = everything.orderBy(F.col("cap") / F.col("weight"), "source_no")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    return numbered.withColumn("level", level).select(
        "source",
        "source_no",
        "source_size",
        F.least(F.col("cap").cast("double"), F.col("weight") * F.max("level").over(everything)).alias("target"),
    )


@dataclass
class Mix:
    """A planned mix: the documents' places, the sources' targets and the drawn blocks.

    ``documents`` has the input's columns with ``size``, ``source_no``,
    ``place`` (row number within the source) and ``start`` (first word within
    the source). ``slots`` has one row per block of the mix: the output
    ``shard`` that takes it, ``source_no`` and ``block``.
    """

    documents: DataFrame
    sources: DataFrame
    slots: DataFrame
    block_words: int

    def pieces(self) -> DataFrame:
        """The drawn part of each document and block: ``source_no, place, first, words, times, first_shard``.

        ``first`` counts words from the document's start; ``first_shard`` is
        the lowest output shard that takes the block.
        """
        length = self.block_words
        start, end = F.col("start"), F.col("start") + F.col("size")
        times = self.slots.groupBy("source_no", "block").agg(
            F.count(F.lit(1)).alias("times"), F.min("shard").alias("first_shard")
        )
        blocks = (
            self.documents.where("size > 0")
            .select("source_no", "place", "start", "size")
            .withColumn("block", F.explode(F.sequence(F.floor(start / length), F.floor((end - 1) / length))))
        )
        first = F.greatest(start, F.col("block") * length)
        last = F.least(end, (F.col("block") + 1) * length)
        return blocks.join(times.hint("merge"), ["source_no", "block"]).select(
            "source_no", "place", (first - start).alias("first"), (last - first).alias("words"), "times", "first_shard"
        )


def shard_counts(quotas: DataFrame, blocks_per_shard: int = BLOCKS_PER_SHARD, seed: int = 42) -> DataFrame:
    """How many blocks each output shard takes from each source: ``source_no, shard, count``.

    ``quotas`` has ``source_no`` and ``slots``, the blocks wanted of the source
    in all. One permutation deals all slots to the shards, so a shard's counts
    are a multinomial draw, conditioned on the sources' totals.
    """
    before = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    runs = (
        quotas.where("slots > 0")
        .withColumn("earlier", F.coalesce(F.sum("slots").over(before), F.lit(0)))
        .withColumn("all_slots", F.sum("slots").over(Window.partitionBy(F.lit(0))))
        .withColumn("run", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / _RUN))))
    )
    last = F.least(F.col("slots"), (F.col("run") + 1) * _RUN) - 1
    slots = spread(runs, always=True).withColumn("slot", F.explode(F.sequence(F.col("run") * _RUN, last)))
    dealt = permuted(F.col("earlier") + F.col("slot"), F.col("all_slots"), F.lit(seed))
    return slots.groupBy("source_no", F.floor(dealt / blocks_per_shard).alias("shard")).agg(
        F.count(F.lit(1)).alias("count")
    )


def plan_mix(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    blocks_per_shard: int = BLOCKS_PER_SHARD,
    seed: int = 42,
) -> Mix:
    """Plan a mix of ``docs`` (``doc_id, source, size`` in words) by each source's target share.

    Each source's documents are laid end to end and cut into blocks of
    ``block_words`` words. :func:`shard_counts` draws how many blocks each
    output shard takes from each source. The shards take them one after another
    from the source's blocks, which run in a new pseudorandom order on each
    pass, so none is drawn more than ``max_repeats`` times. Documents without
    words are never drawn.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = store(source_targets(sizes, weights, max_repeats), "mix-sources")

    numbers = sources.select(F.col("source").alias("_source"), "source_no")
    named = docs.join(numbers, docs["source"].eqNullSafe(numbers["_source"])).drop("_source")
    totals = {"place": F.lit(1), "start": F.col("size")}
    placed = store(with_running_totals(named, "source_no", ["doc_id", "size"], totals), "mix-documents")

    quotas = (
        sources.where("source_size > 0")
        .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
        .withColumn("slots", F.round(F.col("target") / F.col("source_size") * F.col("blocks")).cast("long"))
        .select("source_no", "blocks", "slots")
    )
    counts = store(shard_counts(quotas, blocks_per_shard, seed), "mix-counts")
    shares = with_running_totals(counts, "source_no", ["shard"], {"first_draw": F.col("count")})
    draws = spread(shares.join(quotas, "source_no"), always=True).withColumn(
        "draw", F.explode(F.sequence(F.col("first_draw"), F.col("first_draw") + F.col("count") - 1))
    )
    turn, index = F.floor(F.col("draw") / F.col("blocks")), F.col("draw") % F.col("blocks")
    block = permuted(index, F.col("blocks"), F.lit(seed), F.col("source_no"), turn)
    slots = draws.select("source_no", "shard", block.alias("block"))
    return Mix(placed, sources, slots, block_words)


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix as documents: ``docs`` with each text cut or repeated as it was drawn.

    A document drawn up to ``n`` times gives ``n`` rows; row ``i`` holds the
    words drawn at least ``i`` times: the text as it is if those are all, else
    its words with single spaces and a blank line where some were left out. Its other columns stay and ``n_chars`` follows the
    text. Null and empty texts are never drawn; repeated rows are documents of
    their own.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("row"))
    mix = plan_mix(sized, **settings)
    pieces = (
        mix.pieces()
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))))
        .groupBy("source_no", "place", "copy")
        .agg(F.array_sort(F.collect_list(F.struct("first", "words"))).alias("pieces"))
    )
    words = F.filter(F.split(F.col("row.text"), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def append(text: Column, piece: Column) -> Column:
        taken = F.array_join(F.slice(F.col("words"), piece["first"].cast("int") + 1, piece["words"].cast("int")), " ")
        gap = F.when(text["text"] == "", "").when(text["end"] == piece["first"], " ").otherwise("\n\n")
        return F.struct(
            F.concat(text["text"], gap, taken).alias("text"), (piece["first"] + piece["words"]).alias("end")
        )

    whole = F.aggregate("pieces", F.lit(0).cast("long"), lambda n, piece: n + piece["words"]) == F.col("size")
    nothing = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("end"))
    drawn = (
        mix.documents.select("source_no", "place", "size", "row")
        .join(pieces, ["source_no", "place"])
        .withColumn("words", words)
        .select("row", F.when(whole, F.col("row.text")).otherwise(F.aggregate("pieces", nothing, append)["text"]).alias("text"))
    )
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return drawn.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources to their target weights takes.

    ``first_shard`` is the lowest output shard that takes any of them.
    """
    docs = read_table(spark, base_dir, "documents")
    sized = store(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    mix = plan_mix(sized)
    taken = (
        mix.pieces()
        .groupBy("source_no", "place")
        .agg(F.sum(F.col("words") * F.col("times")).alias("taken"), F.min("first_shard").alias("first_shard"))
    )
    return (
        mix.documents.join(taken.hint("merge"), ["source_no", "place"], "left")
        .join(mix.sources.select("source_no", "source_size", "target"), "source_no")
        .withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long"))
        .select("doc_id", "size", "source_size", "target", "taken", "first_shard")
    )

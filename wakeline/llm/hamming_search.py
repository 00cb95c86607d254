"""Exact nearest neighbours among binary codes by incremental multi-index hashing."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.llm.tables import store
from wakeline.sources.tables import read_table

NEIGHBOURS = 10
#: A 64-bit code is looked up by each of its segments.
SEGMENTS = 4
_WIDTH = 64 // SEGMENTS


def sign_code(vector: Column) -> Column:
    """64-bit code of a vector: bit ``i`` is set if component ``i`` is above 0.

    Components beyond 64 are ignored; missing and null ones leave their bit
    unset, and a null vector gives a null code.
    """

    def bit(value: Column, i: Column) -> Column:
        return F.when(value > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long"))

    bits = F.transform(F.slice(vector, 1, 64), bit)
    return F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))


def _segment(code: Column, number: int) -> Column:
    return F.shiftrightunsigned(code, number * _WIDTH).bitwiseAND((1 << _WIDTH) - 1)


def _ring(radius: int) -> list[int]:
    """Masks that flip exactly ``radius`` bits of a segment."""
    return [sum(1 << b for b in chosen) for chosen in combinations(range(_WIDTH), radius)]


def nearest(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` rows of ``codes`` closest to each query: ``query_id, rank, id, distance``.

    Both tables have ``id, code``; equal distances rank by ``id``. A query that
    is itself a row of ``codes`` finds itself. With fewer than ``k`` rows all
    are returned. Rows with a null id or code are left out, and repeated ids
    count once.

    Each round looks up all segment values that differ from the query's in one
    bit more than before, and verifies the complete distance of what it finds;
    codes farther than the query's ``k``-th best so far are left out in the join.
    After radius ``r``, every code within ``SEGMENTS * (r + 1) - 1`` bits has
    been found, so a query is finished once its ``k``-th distance is that small.
    Equal codes are looked up once and stand for their ``k`` smallest ids. All
    joins shuffle: queries grow with the data, and a broadcast in each round
    would pile up in the driver.
    """
    usable = codes.where("id is not null and code is not null").groupBy("id").agg(F.min("code").alias("code"))
    first = Window.partitionBy("code").orderBy("id")
    members = (
        usable.withColumn("n", F.row_number().over(first))
        .where(F.col("n") <= k)
        .groupBy("code")
        .agg(F.collect_list("id").alias("ids"))
    )
    table = store(members, "codes")
    wanted = min(k, table.agg(F.sum(F.size("ids"))).first()[0] or 0)
    segments = F.explode(F.array(*[F.struct(F.lit(i).alias("segment"), _segment(F.col("code"), i).alias("value")) for i in range(SEGMENTS)]))
    index = table.select(F.col("code").alias("found"), segments.alias("key")).select("found", "key.segment", "key.value").hint("merge")

    asked = queries.where("id is not null and code is not null").groupBy("id").agg(F.min("code").alias("code"))
    active = store(asked.select(F.col("id").alias("query_id"), "code", F.lit(64).alias("bound")), "queries")
    id_type = codes.schema["id"].dataType.simpleString()
    query_type = queries.schema["id"].dataType.simpleString()
    best = codes.sparkSession.createDataFrame([], f"query_id {query_type}, id {id_type}, distance int")
    finished = [best]
    by_query = Window.partitionBy("query_id")
    by_distance = by_query.orderBy("distance", "id")
    for radius in range(_WIDTH + 1 if wanted else 0):
        ring = F.explode(F.lit(_ring(radius)).cast("array<long>"))
        probes = (
            active.select("query_id", "code", "bound", segments.alias("key"))
            .withColumn("flip", ring)
            .select("query_id", "code", "bound", "key.segment", F.col("key.value").bitwiseXOR(F.col("flip")).alias("value"))
        )
        distance = F.bit_count(F.col("code").bitwiseXOR(F.col("found")))
        met = (probes["segment"] == index["segment"]) & (probes["value"] == index["value"]) & (distance <= F.col("bound"))
        reached = probes.join(index, met).select("query_id", "found", distance.alias("distance")).distinct()
        rows = reached.join(table.withColumnRenamed("code", "found").hint("merge"), "found").select(
            "query_id", F.explode("ids").alias("id"), "distance"
        )
        covered = SEGMENTS * (radius + 1) - 1
        last = F.when(F.count(F.lit(1)).over(by_query) >= wanted, F.max("distance").over(by_query)).otherwise(64)
        best = store(
            best.unionByName(rows)
            .distinct()
            .withColumn("rank", F.row_number().over(by_distance))
            .where(F.col("rank") <= k)
            .drop("rank")
            .withColumn("last", last),
            "nearest",
        )
        finished.append(best.where(F.col("last") <= covered).drop("last"))
        standing = best.groupBy("query_id").agg(F.max("last").alias("last")).hint("merge")
        active = store(
            active.join(standing, "query_id", "left")
            .select("query_id", "code", F.coalesce("last", "bound").alias("bound"))
            .where(F.col("bound") > covered),
            "queries",
        )
        best = best.where(F.col("last") > covered).drop("last")
        if active.isEmpty():
            break
    found = finished[0]
    for part in finished[1:]:
        found = found.unionByName(part)
    return found.select("query_id", F.row_number().over(by_distance).alias("rank"), "id", "distance")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every hundredth embedding, the ten closest of all embeddings by their sign codes."""
    vectors = read_table(spark, base_dir, "embeddings")
    codes = store(vectors.select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code")), "sign-codes")
    return nearest(codes, codes.where("id % 100 = 0"))

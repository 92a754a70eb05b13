"""Mixing sources to target weights by Sainte-Laguë apportionment.

Every source gets a target number of words by weight, but at most a fixed multiple of what
it has. The mix is then made of equal blocks of words:

1. The blocks are apportioned to sources as seats are to parties: one by one to the highest
   quotient of target and next odd number.
2. A source's documents are dealt into shards, and the same rule gives each shard an integer
   quota of the source's blocks.
3. In a shard, the documents lie end to end in a seeded random order. A quota takes all
   blocks of the shard as often as it can, and then the first ones of that order once more.

Quotients are never listed for each block: those certain to win are counted by one division,
and only the few next to the limit are ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline import tables
from meterline.llm.storage import stored
from meterline.operators.joins import bounded_broadcast

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Size of the mix as a percentage of the corpus, and the most that a source may give as a multiple of its size.
PERCENT, MOST_TIMES = 150, 2
#: Words in a block, and about how many documents a shard holds.
BLOCK_WORDS, SHARD_DOCUMENTS = 8, 1 << 13
SEED = 13
#: A word is a run of characters other than white space.
WORD = r"[^\x20\x09-\x0D]+"


def apportioned(parties: DataFrame, group: list[str], claim: str, seats: str) -> DataFrame:
    """``parties`` with ``quota``: the group's ``seats`` shared by highest quotients ``claim / (2 n - 1)``.

    ``parties`` needs a unique ``party`` within its group; ties go to the lesser one. The seats
    that a party is sure of, and those it may reach at most, follow from the group's totals:
    with ``k`` parties, rounding moves the common divisor by no more than ``k / 2`` seats.
    """
    whole = Window.partitionBy(*group)
    total = F.sum(claim).over(whole)
    half = F.count_if(F.col(claim) > 0).over(whole) / 2
    share = F.when(total > 0, F.col(claim) / total).otherwise(0.0)
    # One seat of slack on each side covers the rounding of the divisions.
    sure = F.greatest(F.floor(share * F.greatest(F.col(seats) - half, F.lit(0)) + 0.5) - 1, F.lit(0))
    reach = F.when(F.col(claim) > 0, F.floor(share * (F.col(seats) + half) + 0.5) + 1).otherwise(0)
    bounds = parties.withColumns({"sure": sure, "reach": reach})
    open_seats = F.col(seats) - F.sum("sure").over(whole)
    rivals = bounds.withColumn("open", open_seats).where("reach > sure").select(
        *group, "party", "open", F.col(claim).alias("claim"), F.explode(F.sequence(F.col("sure") + 1, "reach")).alias("n"))
    order = Window.partitionBy(*group).orderBy(F.desc(F.col("claim") / (2 * F.col("n") - 1)), "party", "n")
    won = rivals.withColumn("place", F.row_number().over(order)).where("place <= open").groupBy(*group, "party").agg(F.count("*").alias("won"))
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in [*group, "party"]]
    return bounds.alias("a").join(won.alias("b"), same, "left").select(
        *[F.col(f"a.{c}") for c in parties.columns], (F.col("sure") + F.coalesce("won", F.lit(0))).alias("quota"))


def targets(sources: DataFrame, weights: tuple[int, ...], percent: int, most_times: int) -> DataFrame:
    """``sources`` (with ``source, source_size``) with its place ``party`` and its ``target`` number of words.

    Sources fill up in order of how soon their weight brings them to their limit; what the full
    ones leave is shared by weight among the others.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("party") - 1, F.lit(len(weights))) + 1).cast("int"))
    limited = sources.withColumn("party", F.row_number().over(order).cast("long")).withColumns(
        {"weight": weight, "most": F.col("source_size") * most_times})
    filling = Window.orderBy(F.col("most") / F.col("weight"), "party")
    earlier = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    wanted = F.sum("source_size").over(Window.partitionBy()) * percent / 100
    level = (wanted - earlier) / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    filled = limited.withColumn("level", level).withColumn("level", F.max("level").over(Window.partitionBy()))
    return filled.select(*sources.columns, "party", F.least("most", F.col("level") * F.col("weight")).alias("target"))


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, percent: int = PERCENT, most_times: int = MOST_TIMES,
          block_words: int = BLOCK_WORDS, shard_documents: int = SHARD_DOCUMENTS, seed: int = SEED) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` of every document of ``docs`` (``doc_id, text, source``).

    ``taken`` is the number of words that the mix takes from the document, repeats counted:
    usually all of them a whole number of times, and a part of the one at which a quota ends.
    It never exceeds ``most_times`` the document's size. A source's taken words differ from its
    target by about a block. Documents without a source are a source of their own, ranked last.
    Null, empty and blank texts have size 0 and give nothing. Repeated rows count as documents
    of their own. An empty table gives no rows; other columns are ignored.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = stored(docs.select(F.col("doc_id").cast("long"), "source", size.alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("lot")), "sizes")
    sources = stored(targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents")), weights, percent, most_times), "targets")
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    sources = stored(apportioned(sources.withColumn("blocks", blocks), [], "target", "blocks").withColumnRenamed("party", "number"), "source-quotas")
    shard = F.pmod("lot", F.ceil(F.col("documents") / shard_documents))
    small = bounded_broadcast(sources.withColumnRenamed("source", "name"))
    placed = rows.join(small, F.col("source").eqNullSafe(F.col("name"))).withColumn("shard", shard)
    shards = placed.groupBy("number", F.col("shard").alias("party")).agg(F.sum("size").alias("shard_size"), F.first("quota").alias("blocks"))
    quotas = apportioned(stored(shards, "shards"), ["number"], "shard_size", "blocks").withColumnRenamed("party", "shard")
    laid = Window.partitionBy("number", "shard").orderBy(F.xxhash64("lot"), "lot", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    words = F.least(F.col("quotas.quota") * block_words, F.col("shard_size") * most_times)
    times = F.when(F.col("shard_size") > 0, F.floor(words / F.col("shard_size"))).otherwise(0)
    start = F.coalesce(F.sum("size").over(laid), F.lit(0))
    part = F.least(F.greatest(F.col("words") - F.col("times") * F.col("shard_size") - F.col("start"), F.lit(0)), "size")
    return placed.withColumn("start", start).join(quotas.alias("quotas"), ["number", "shard"]).withColumns({"words": words, "times": times}).select(
        "doc_id", "size", "source_size", "target", (F.col("times") * F.col("size") + part).alias("taken"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of one and a half times the corpus takes from every document."""
    return mixed(tables.read_table(spark, folder, "documents"))

"""Finding benchmark passages in training documents by SimHash windows.

Words are compared without case and punctuation, five at a time. A text can hold an item
only if it has one of the item's leading shingles, the rarest ones that together outweigh
what similar sets may differ in. Windows of such texts that are as long as the item get a
64-bit SimHash. Of two fingerprints that differ in at most 31 bits, one of 32 blocks is
equal, so joins on the blocks find every such pair among these texts and items; the
similarity of the weighted shingle sets decides.
Unrelated fingerprints differ in 32 bits on average, so similar ones are practically never
further apart than that.
All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline import tables
from meterline.llm.storage import stored
from meterline.operators.joins import bounded_broadcast

WIDTH = 5
LEAST_SIMILARITY = 0.8
BITS, BLOCKS = 64, 32
RADIUS = BLOCKS - 1
SPACES = "\n\t\r\v\f"
PUNCTUATION = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "“”‘’«»„…–—"
WINDOW = ["text_key", "start", "n_words"]


def word_list(text: Column) -> Column:
    """Lower-case words without punctuation."""
    plain = F.translate(F.lower(F.coalesce(text, F.lit(""))), SPACES + PUNCTUATION, " " * len(SPACES))
    return F.array_remove(F.split(plain, " "), "")


def shingle_list(words: str) -> Column:
    """Hashes of the five words from each position on; empty for fewer than five words."""
    last = F.size(words) - WIDTH
    run = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(F.col(words), i + j) for j in range(WIDTH))))
    return F.when(last >= 0, run).otherwise(F.array().cast("array<long>"))


def shingled(rows: DataFrame, *keep: str) -> DataFrame:
    """The rows' ``keep`` columns with ``n_words`` and ``shingles``."""
    # The generator keeps Spark from repeating the split inside each step of the shingle expression.
    listed = rows.select(*keep, F.explode(F.array(word_list(F.col("text")))).alias("words"))
    return listed.select(*keep, F.size("words").alias("n_words"), shingle_list("words").alias("shingles"))


def fingerprints(weighed: DataFrame, keys: list[str]) -> DataFrame:
    """SimHash of each key's shingles: every bit goes with the weightier side."""
    sides = [F.sum(F.when(F.getbit("shingle", F.lit(b)) == 1, F.col("weight")).otherwise(-F.col("weight"))).alias(f"b{b}")
             for b in range(BITS)]
    sums = weighed.groupBy(*keys).agg(F.sum("weight").alias("total"), *sides)
    bits = F.array(*(F.when(F.col(f"b{b}") > 0, F.lit(1 << b if b < BITS - 1 else -(1 << b))).otherwise(F.lit(0)).cast("long")
                     for b in range(BITS)))
    value = F.reduce(bits, F.lit(0).cast("long"), lambda some, bit: some.bitwiseOR(bit))
    return sums.select(*keys, "total", value.alias("fingerprint"))


def with_blocks(rows: DataFrame) -> DataFrame:
    """A row for each block of the fingerprint."""
    size = BITS // BLOCKS
    parts = [F.shiftrightunsigned("fingerprint", size * b).bitwiseAND(F.lit((1 << size) - 1)) for b in range(BLOCKS)]
    return rows.select("*", F.posexplode(F.array(*parts)).alias("block", "part"))


def leading_shingles(in_items: DataFrame) -> DataFrame:
    """``item_id, shingle``: of each item, the heaviest shingles that make up more than a fifth of its weight.

    Sets of the least similarity share at least four fifths of the item's weight, so they
    share one of these. Heavy shingles are those of few items.
    """
    item = Window.partitionBy("item_id")
    before = F.sum("weight").over(item.orderBy(F.desc("weight"), "shingle").rowsBetween(Window.unboundedPreceding, -1))
    allowed = (1 - LEAST_SIMILARITY + 1e-9) * F.sum("weight").over(item)
    return in_items.select("item_id", "shingle", (F.coalesce(before, F.lit(0.0)) <= allowed).alias("leads")).where("leads").drop("leads")


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``text_key, item_id, similarity, start, n_words``: the most similar window of each text and item.

    ``text_key`` is the hash of the text, so copies share their rows and ids aren't needed.
    """
    items = stored(shingled(benchmark.where("item_id IS NOT NULL"), "item_id"), "benchmark-shingles")
    placed = items.select("item_id", "n_words", F.posexplode("shingles").alias("place", "shingle"))
    number = F.lit(float(items.count() + 1))
    weights = placed.groupBy("shingle").agg(F.log(1 + number / F.count_distinct("item_id")).alias("weight"))
    weights = bounded_broadcast(stored(weights, "shingle-weights"))

    keyed = docs.where("text IS NOT NULL").select("text", F.xxhash64("text").alias("text_key"))
    in_items = stored(placed.select("item_id", "n_words", "shingle").distinct().join(weights, "shingle"), "item-shingles")
    found = stored(shingled(keyed, "text_key").select("text_key", F.posexplode("shingles").alias("at", "shingle"))
                   .join(weights.select("shingle"), "shingle"), "benchmark-shingles-in-texts")
    pairs = stored(found.select("text_key", "shingle").distinct().join(bounded_broadcast(leading_shingles(in_items)), "shingle")
                   .select("text_key", "item_id").distinct(), "texts-and-items")
    anchors = bounded_broadcast(placed.select("shingle", "place", "n_words").distinct())
    windows = stored(found.join(bounded_broadcast(pairs.select("text_key").distinct()), "text_key", "left_semi").join(anchors, "shingle")
                     .select("text_key", F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("start"), "n_words").distinct(),
                     "anchored-windows")
    texts = keyed.join(bounded_broadcast(windows.select("text_key").distinct()), "text_key", "left_semi").dropDuplicates(["text_key"])
    inside = shingled(texts, "text_key").drop("n_words").join(windows, "text_key")
    parts = F.slice("shingles", F.col("start") + 1, F.greatest(F.col("n_words") - WIDTH + 1, F.lit(1)))
    weight = F.coalesce("weight", F.log(1 + number)).alias("weight")
    in_windows = stored(inside.select(*WINDOW, F.explode(F.array_distinct(parts)).alias("shingle"))
                        .join(weights, "shingle", "left").select(*WINDOW, "shingle", weight), "window-shingles")

    ours = with_blocks(fingerprints(in_windows, WINDOW).join(bounded_broadcast(pairs), "text_key"))
    theirs = with_blocks(stored(fingerprints(in_items, ["item_id", "n_words"]), "item-fingerprints")).select(
        "item_id", "n_words", "block", "part", F.col("fingerprint").alias("item_fingerprint"), F.col("total").alias("item_total"))
    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint")))
    near = ours.join(bounded_broadcast(theirs), ["item_id", "n_words", "block", "part"]).where(apart <= RADIUS).select(
        *WINDOW, "item_id", "total", "item_total").distinct()
    shared = near.join(in_windows, WINDOW).join(in_items.select("item_id", "shingle"), ["item_id", "shingle"]).groupBy(
        *WINDOW, "item_id", "total", "item_total").agg(F.sum("weight").alias("shared"))
    similarity = F.col("shared") / (F.col("total") + F.col("item_total") - F.col("shared"))
    best = shared.withColumn("similarity", similarity).where(F.col("similarity") >= LEAST_SIMILARITY)
    return best.groupBy("text_key", "item_id").agg(
        F.max_by(F.struct("similarity", "start", "n_words"), F.struct("similarity", -F.col("start"))).alias("w")).select(
        "text_key", "item_id", "w.*")


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, similarity, start, n_words`` for every document that holds a benchmark item.

    ``start`` counts words. Null and short texts (under five words) hold nothing and items under
    five words are not searched; repeated documents each get their rows; repeated items count
    once; without benchmark items, or documents, there are no rows; further columns are ignored.
    """
    found = stored(leaks(docs, benchmark), "leaks")
    return docs.select("doc_id", F.xxhash64("text").alias("text_key")).join(bounded_broadcast(found), "text_key").drop("text_key")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all columns."""
    found = stored(leaks(docs, benchmark).select("text_key").distinct(), "leaks")
    held = F.xxhash64(docs["text"]) == found["text_key"]
    return docs.join(bounded_broadcast(found), held, "left_anti")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items in every document."""
    return leaked_items(tables.read_table(spark, folder, "documents"), tables.read_table(spark, folder, "benchmark"))

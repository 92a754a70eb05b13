"""Rule filter for web text: repetition rules, then language-specific perplexity bands.

The language model counts every character 4-gram once per document that contains
it, over all documents that pass the base rules, so a page that repeats one pattern
a thousand times teaches the model no more than one that shows it once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import tables
from meterline.llm import kneser_ney
from meterline.llm.storage import stored
from meterline.llm.textblocks import SAME_CASE, WHITE_SPACE, TextBlock, Words, blocks, mix, shingles, tallied, text_bytes, words
from meterline.operators.joins import bounded_broadcast

WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
#: Quartile distances a document's deviation may lie outside its language's quartiles.
BAND_WIDTH = 3.0
#: From this many symbols on, longer documents get no narrower band.
SETTLED_LENGTH = 2_500

SYMBOL = np.zeros(256, np.int64)
SYMBOL[[ord(c) for c in "#*$%&|<>"]] = 1

BASE_COLUMNS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"
SCORED = f"row long, doc_id long, lang string, text_key long, {BASE_COLUMNS}, log10_perplexity double, n_chars_scored long, rare array<long>"


def repeated_words(found: Words) -> np.ndarray:
    """Words of each text that lie in a five-word window found at least twice in that text."""
    rows = found.rows
    windows, at = shingles(found, WINDOW)
    own = mix(windows + rows[at].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(own)
    same = own[order][1:] == own[order][:-1]
    repeated = np.zeros(len(own), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    change = np.zeros(len(rows) + 1, np.int64)
    change[at[repeated]] += 1
    change[at[repeated] + WINDOW] -= 1
    return np.bincount(rows, np.cumsum(change)[:-1] > 0, len(found.bounds) - 1).astype(np.int64)


def duplicate_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def base_columns(texts: pa.Array, block: TextBlock) -> dict[str, np.ndarray]:
    """The counted features of each text and the verdict of the base rules."""
    found = words(block, SAME_CASE)
    character = ((block.data & 0xC0) != 0x80) & ~WHITE_SPACE[block.data]
    n_words, repeats = found.counts, repeated_words(found)
    return {
        "n_words": n_words,
        "word_chars": block.sums(character.astype(np.int64)),
        "n_symbols": block.sums(SYMBOL[block.data]),
        "n_dup_lines": np.array([duplicate_lines(t) for t in texts.to_pylist()], np.int64),
        "n_repeat_words": repeats,
        "base_failed": (n_words < LEAST_WORDS) | (100 * repeats > MOST_REPEATED_PERCENT * n_words),
    }


def passing_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of a task's documents that pass the base rules each 4-gram occurs."""
    gram_bits = kneser_ney.ORDER * kneser_ney.SYMBOL_BITS

    def counts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in blocks(batches):
            block = text_bytes(batch.column("text"))
            found = words(block, SAME_CASE)
            failed = (found.counts < LEAST_WORDS) | (100 * repeated_words(found) > MOST_REPEATED_PERCENT * found.counts)
            keys, counted = kneser_ney.grams(block)
            sizes = np.diff(block.offsets)
            counted &= ~np.repeat(failed, sizes)
            rows = np.repeat(np.arange(len(sizes), dtype=np.int64), sizes)
            once, _ = tallied((rows[counted] << gram_bits) | keys[counted])
            yield tallied(once.astype(np.uint32))

    yield from kneser_ney.added_up(counts())


def scored_documents(docs: DataFrame, model: kneser_ney.Model, rare: DataFrame) -> DataFrame:
    """Base features and log10 perplexity per symbol of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in blocks(batches):
            texts = batch.column("text")
            block = text_bytes(texts)
            logs, symbols, listed = shared.value.log10_sums(block)
            yield pa.RecordBatch.from_pydict({
                "row": row + np.arange(batch.num_rows),
                "doc_id": batch.column("doc_id"), "lang": batch.column("lang"), "text_key": batch.column("text_key"),
                **base_columns(texts, block), "log10_perplexity": -logs / symbols, "n_chars_scored": symbols, "rare": listed})
            row += batch.num_rows

    rows = docs.select(F.col("doc_id").cast("long"), "lang", F.xxhash64("text").alias("text_key"), "text").mapInArrow(score, SCORED)
    return kneser_ney.with_rare_grams(stored(rows, "partly-scored"), rare, "n_chars_scored")


def with_bands(scored: DataFrame, width: float = BAND_WIDTH) -> DataFrame:
    """Adds ``deviation``, its language's ``band_low`` and ``band_high``, and ``in_band``.

    The deviation is the distance of a document's log10 perplexity from its language's
    median, times the square root of its length: chance alone moves short texts further.
    Copies of a text count once in medians and quartiles, so a much copied page can't narrow
    the band of its language.
    """
    lang = F.coalesce("lang", F.lit("und"))
    length = F.sqrt(F.least("n_chars_scored", F.lit(SETTLED_LENGTH)))
    sound = scored.where(~F.col("base_failed")).groupBy(lang.alias("band"), "text_key").agg(
        F.first("log10_perplexity").alias("log10_perplexity"), F.first(length).alias("length"))
    middle = sound.groupBy("band").agg(F.percentile_approx("log10_perplexity", 0.5, 10_000).alias("middle"))
    middle = bounded_broadcast(stored(middle, "medians"))
    moved = scored.withColumn("band", lang).join(middle, "band", "left")
    moved = moved.withColumn("deviation", (F.col("log10_perplexity") - F.col("middle")) * length)
    away = (F.col("log10_perplexity") - F.col("middle")) * F.col("length")
    spread = sound.join(middle, "band").groupBy("band").agg(F.percentile_approx(away, [0.25, 0.75], 10_000).alias("q"))
    far = width * (F.col("q")[1] - F.col("q")[0])
    spread = spread.select("band", (F.col("q")[0] - far).alias("band_low"), (F.col("q")[1] + far).alias("band_high"))
    inside = F.col("deviation").between(F.col("band_low"), F.col("band_high"))
    return moved.join(bounded_broadcast(stored(spread, "bands")), "band", "left").withColumn("in_band", F.coalesce(inside, F.lit(False))).drop("band", "middle", "text_key")


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document with its features, ``base_failed`` and ``kept``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; other columns are ignored. A null
    text has no words and fails the base rules; a null ``lang`` has a band of its own;
    repeated rows each get their row; an empty table gives no rows.
    """
    found = docs.select("text").mapInArrow(passing_grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    model, rare = kneser_ney.interpolated(stored(found, "ngram-counts"))
    judged = with_bands(stored(scored_documents(docs, model, rare), "quality-rules"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("in_band")).alias("kept"),
        "log10_perplexity", "deviation", "band_low", "band_high")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The quality verdict of every document in ``documents``."""
    return quality_verdicts(tables.read_table(spark, folder, "documents"))

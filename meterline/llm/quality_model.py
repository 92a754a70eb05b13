"""Quality classifier: perplexity under a language model of trusted text.

A document is kept unless it is less likely than almost all text of its language.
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
from meterline.llm.textblocks import blocks, text_bytes
from meterline.operators.joins import bounded_broadcast

#: Share of a language's trusted documents whose length-scaled deviation lies below the limit.
QUANTILE = 0.995
#: The limit lies this many times as far from the median as that quantile.
MARGIN = 1.5
#: From this many symbols on, longer documents get no narrower limit.
SETTLED_LENGTH = 2_500


def scored(docs: DataFrame, model: kneser_ney.Model, rare: DataFrame) -> DataFrame:
    """log10 perplexity per symbol of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in blocks(batches):
            logs, symbols, listed = shared.value.log10_sums(text_bytes(batch.column("text")))
            yield pa.RecordBatch.from_pydict({
                "row": row + np.arange(batch.num_rows), "doc_id": batch.column("doc_id"), "lang": batch.column("lang"),
                "n_symbols": symbols, "log10_perplexity": -logs / symbols, "rare": listed})
            row += batch.num_rows

    rows = docs.select(F.col("doc_id").cast("long"), "lang", "text").mapInArrow(
        score, "row long, doc_id long, lang string, n_symbols long, log10_perplexity double, rare array<long>")
    return kneser_ney.with_rare_grams(stored(rows, "partly-scored"), rare, "n_symbols")


def quality_classes(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """``doc_id, lang, log10_perplexity, deviation, limit, kept`` for every document.

    ``trusted_ids`` (column ``doc_id``) names the trusted documents. A null text counts as
    empty and is kept; a null ``lang`` is a language of its own; a language without trusted
    text gets the widest limit of the others; without any trusted text all are kept.
    """
    trusted = trusted_ids.where("doc_id IS NOT NULL").select("doc_id").distinct()
    known = docs.select("doc_id", "text").join(bounded_broadcast(trusted), "doc_id", "left_semi")
    rows = stored(scored(docs, *kneser_ney.interpolated(stored(kneser_ney.gram_counts(known), "ngram-counts"))), "perplexities")
    lang = F.coalesce("lang", F.lit("und"))
    rows = rows.withColumn("band", lang)
    reference = rows.join(bounded_broadcast(trusted), "doc_id", "left_semi")
    middle = reference.groupBy("band").agg(F.percentile_approx("log10_perplexity", 0.5, 10_000).alias("middle"))
    length = F.sqrt(F.least("n_symbols", F.lit(SETTLED_LENGTH)))
    away = ((F.col("log10_perplexity") - F.col("middle")) * length).alias("deviation")
    limits = reference.join(bounded_broadcast(stored(middle, "medians")), "band").select("band", "middle", away).groupBy("band", "middle").agg(
        (MARGIN * F.percentile_approx("deviation", QUANTILE, 10_000)).alias("limit"))
    limits = bounded_broadcast(stored(limits, "limits"))
    widest = limits.agg(F.max("middle").alias("any_middle"), F.max("limit").alias("any_limit"))
    judged = rows.join(limits, "band", "left").join(F.broadcast(widest), how="left")
    judged = judged.withColumn("middle", F.coalesce("middle", "any_middle")).withColumn("limit", F.coalesce("limit", "any_limit"))
    return judged.select("doc_id", "lang", "log10_perplexity", away, "limit",
                         F.coalesce(away <= F.col("limit"), F.lit(True)).alias("kept"))


def document_quality_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality class; documents labelled as good are the trusted text."""
    labels = tables.read_table(spark, folder, "labels").where("quality = 1")
    return quality_classes(tables.read_table(spark, folder, "documents"), labels)

"""Hard negatives for contrastive training: near vectors of another label, but not too near.

Each anchor first gets its positives, the best-scoring vectors of its own label. Every
positive's score opens a window of scores; the best vectors of other labels inside it are
the hard negatives. Both searches use Fagin's threshold algorithm:

1. The vectors are dealt into blocks of one label. A block sorts its vectors once for every
   dimension.
2. An anchor reads all those lists in step, each from the end that its own sign prefers, and
   scores every vector when it first meets it.
3. No vector further down can score more than the sum of the list entries just read, each
   times the anchor's component. The search stops once this threshold lies strictly below
   every window's last wanted score, so that ties are still found.

The best of all blocks are merged by rank. Anchors travel to the blocks; pairs of vectors
are never listed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline import tables
from meterline.llm.storage import stored
from meterline.operators.joins import bounded_broadcast

#: Components are multiplied by this and rounded down, so that scores are whole numbers.
SCALE = 256
POSITIVES, NEGATIVES = 5, 3
#: A negative scores between these percentages of the positive's score.
LOW_PERCENT, HIGH_PERCENT = 50, 95
#: Vectors searched together by one task.
BLOCK_SIZE = 16_384
#: Anchors that one task searches a block for.
GROUP_SIZE = 32_768
#: List entries read before the threshold is first looked at, as a share of the block.
FIRST_STEP = 64
#: The largest whole number up to which doubles, and so their products and sums here, are exact.
EXACT = 2**53
LONGS = pa.int64()


class Best(NamedTuple):
    """Vectors found by a search: which window, which vector of the block, and its score."""

    windows: np.ndarray
    members: np.ndarray
    scores: np.ndarray


class SortedLists:
    """The vectors of a block, by id, and their order in every dimension."""

    def __init__(self, ids: list[int], rows: list[int], vectors: list[np.ndarray]) -> None:
        order = np.lexsort((rows, ids))
        self.ids, self.rows = np.array(ids)[order], np.array(rows)[order]
        self.vectors = np.stack(vectors)[order]
        self.doubles = self.vectors.astype(float)
        self.largest = np.abs(self.doubles).max()
        self.order = np.argsort(self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.order, axis=0)

    def search(self, anchor: np.ndarray, row: int, low: np.ndarray, high: np.ndarray, wanted: int) -> Best:
        """The ``wanted`` best vectors, but for ``row`` itself, for each window of scores from ``low`` to ``high``."""
        size, width = self.vectors.shape
        exact = self.largest * np.abs(anchor.astype(float)).max() * width < EXACT
        vectors, anchor = (self.doubles, anchor.astype(float)) if exact else (self.vectors, anchor)
        forwards = anchor < 0
        scores = np.zeros(size, anchor.dtype)
        seen = np.zeros(size, bool)
        depth, step = 0, max(1, size // FIRST_STEP)
        while True:
            until = min(size, depth + step)
            met = np.zeros(size, bool)
            met[self.order[depth:until, forwards]] = True
            met[self.order[size - until:size - depth, ~forwards]] = True
            new = np.flatnonzero(met & ~seen)
            if 2 * len(new) > size:
                scores = vectors @ anchor
            elif len(new):
                scores[new] = vectors[new] @ anchor
            seen |= met
            threshold = np.where(forwards, self.values[until - 1], self.values[size - until]) @ anchor
            others = seen & (self.rows != row)
            found = [self.best(scores, np.flatnonzero(others & (scores >= a) & (scores <= b)), wanted) for a, b in zip(low, high)]
            if until == size or all(a > b or threshold < (scores[f[-1]] if len(f) == wanted else a) for f, a, b in zip(found, low, high)):
                members = np.concatenate(found)
                return Best(np.repeat(np.arange(len(found)), [len(f) for f in found]), members, scores[members].astype(np.int64))
            depth, step = until, 2 * step

    @staticmethod
    def best(scores: np.ndarray, members: np.ndarray, wanted: int) -> np.ndarray:
        """The ``wanted`` highest of ``members``, the earlier one first among equals."""
        if len(members) > wanted:
            least = np.partition(scores[members], len(members) - wanted)[len(members) - wanted]
            members = members[scores[members] >= least]
        return members[np.argsort(-scores[members], kind="stable")][:wanted]


FOUND = "anchor long, window long, id long, row long, score long"


def searched(batches: Iterable[pa.RecordBatch], wanted: int) -> Iterator[pa.RecordBatch]:
    """Search each cell's vectors for its anchors.

    Rows come ordered by ``cell``, first its vectors (``low`` is null), then its anchors with
    the windows to fill.
    """
    place, lists = None, None
    ids, rows, vectors = [], [], []
    for batch in batches:
        results = []
        values = batch.column("vector")
        each = values.flatten().to_numpy().reshape(len(values), -1)
        for vector, cell, name, row, low, high in zip(each, *(batch.column(c).to_pylist() for c in ("cell", "id", "row", "low", "high"))):
            if cell != place:
                place, lists = cell, None
                ids, rows, vectors = [], [], []
            if low is None:
                ids.append(name)
                rows.append(row)
                vectors.append(vector)
            elif ids:
                lists = lists or SortedLists(ids, rows, vectors)
                best = lists.search(vector, row, np.array(low), np.array(high), wanted)
                results.append(np.stack([np.full(len(best.members), row), best.windows, lists.ids[best.members],
                                         lists.rows[best.members], best.scores]))
        if results:
            yield pa.RecordBatch.from_arrays([pa.array(x, LONGS) for x in np.concatenate(results, axis=1)],
                                             names=["anchor", "window", "id", "row", "score"])


def ranked(found: DataFrame, wanted: int) -> DataFrame:
    """The ``wanted`` best of each anchor's windows over all blocks, with their ``rank``."""
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def search(vectors: DataFrame, anchors: DataFrame, wanted: int, blocks: int, groups: int) -> DataFrame:
    """The best vectors for the windows of ``anchors``.

    ``vectors`` has ``block, id, row, vector``; ``anchors`` has these columns, one row for each
    block to visit, and its windows as lists ``low`` and ``high``. Each block meets each of
    the ``groups`` of anchors in a task of its own.
    """
    none = F.lit(None).cast("array<long>")
    group = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))
    columns = ["cell", "id", "row", "vector", "low", "high"]
    both = vectors.select("*", group.alias("group")).withColumns({"low": none, "high": none}).unionByName(
        anchors.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups))), allowMissingColumns=True).withColumn(
        "cell", F.col("block") * groups + F.col("group")).select(columns)
    dealt = both.repartitionById(blocks * groups, F.col("cell").cast("int")).sortWithinPartitions("cell", F.col("low").isNotNull())
    return ranked(dealt.mapInArrow(lambda b: searched(b, wanted), FOUND), wanted)


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """``id, label, vector`` of the rows with a label and a vector of finite components, in whole numbers."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)).where(finite).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x.cast("double") * scale)))


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   low: int = LOW_PERCENT, high: int = HIGH_PERCENT, scale: int = SCALE, block_size: int = BLOCK_SIZE) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the anchors among ``rows``.

    ``rows`` has ``id, label, vector``; a shorter vector counts as ending in zeros. Scores are inner products of
    the components times ``scale``, rounded down. An anchor has up to ``positives`` positives, and
    each of them up to ``negatives`` negatives that score from ``low`` to ``high`` percent of it;
    a pair without any has no row. Equal scores rank by smaller id. Rows without an id, a label or
    a vector, with an empty one, or with a missing or non-finite component, take no part. Repeated rows take part
    one by one: each is another row than its copies. An empty table gives no rows; other
    columns are ignored. Scores must fit a long.
    """
    rows = whole_vectors(rows.select(F.col("id").cast("long"), "label", "vector"), scale)
    rows = stored(rows.withColumn("anchor", F.coalesce(is_anchor, F.lit(False))).withColumn("row", F.monotonically_increasing_id()), "vectors")
    parts = F.ceil(F.count("*") / block_size)
    labels = rows.groupBy("label").agg(parts.alias("parts"), F.count_if("anchor").alias("anchors"), F.max(F.size("vector")).alias("width"))
    labels = stored(labels.withColumn("until", F.sum("parts").over(Window.orderBy("label"))), "labels")
    blocks, anchors, width = labels.agg(F.max("until"), F.sum("anchors"), F.max("width")).first()
    if not anchors:
        return rows.where("anchor").selectExpr("id anchor_id", "id positive_id", "1 rank", "id negative_id", "id positive_score", "id negative_score")
    groups = -(-anchors // GROUP_SIZE)
    zeros = F.array_repeat(F.lit(0).cast("long"), width - F.size("vector"))
    placed = rows.join(bounded_broadcast(labels.withColumn("start", F.col("until") - F.col("parts"))), "label").withColumn(
        "vector", F.concat("vector", zeros))
    vectors = placed.select("id", "row", "vector", (F.col("start") + F.pmod(F.xxhash64("row"), F.col("parts"))).alias("block"))
    anchors = placed.where("anchor").select("id", "row", "vector", "start", "until")

    def visits(first: Column, until: Column) -> Column:
        return F.when(until > first, F.sequence(first, until - 1)).otherwise(F.array().cast("array<long>"))

    own, first, last = visits(F.col("start"), F.col("until")), F.lit(0).cast("long"), F.lit(blocks)
    others = F.concat(visits(first, F.col("start")), visits(F.col("until"), last))
    anywhere = {"low": F.array(F.lit(-(2**62))), "high": F.array(F.lit(2**62))}
    near = stored(search(vectors, anchors.withColumn("block", F.explode(own)).withColumns(anywhere), positives, blocks, groups), "positives")
    near = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("near"))
    windows = {"low": F.transform("near", lambda p: F.ceil(p.score * low / 100)),
               "high": F.transform("near", lambda p: F.floor(p.score * high / 100))}
    chosen = anchors.join(near.withColumnRenamed("anchor", "row"), "row")
    far = search(vectors, chosen.withColumn("block", F.explode(others)).withColumns(windows), negatives, blocks, groups)
    positive = F.get("near", F.col("window").cast("int"))
    return far.join(chosen.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"), "near"), "anchor").select(
        "anchor_id", positive.id.alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        positive.score.alias("positive_score"), F.col("score").alias("negative_score"))


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth vector.

    Every seventh vector is given the next label first, as a harder case: these vectors lie
    among those of a label that is not theirs.
    """
    rows = tables.read_table(spark, folder, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.select(F.col("vec_id").alias("id"), moved.alias("label"), F.col("embedding").alias("vector")),
                          F.col("id") % 50 == 0)

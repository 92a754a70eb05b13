"""Log-probability of texts under a word model with deleted interpolation.

A word's probability after another mixes the pair's maximum-likelihood estimate with the
word's own smoothed estimate. The mixing weight depends on how often the context occurs;
expectation-maximisation learns the weights on a part of the training texts, each of which
is deleted from the counts while it is scored.

All words and all pairs of words count, however rare. Texts are kept in blocks of a few
megabytes. A block sends each of its different words and pairs once to where they are
counted, and gets their counts back, so no task needs a table of the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import tables
from meterline.llm.storage import stored
from meterline.llm.textblocks import STEPS, blocks, fold_of, mix, text_bytes, words

#: Token that ends every text and is the context of its first word.
END = np.uint64(0x454E44)
#: Bytes of text in a block, and bytes of text whose words and pairs are counted together.
BLOCK_SIZE, COUNTED_TOGETHER = 6 << 20, 16 << 20
FOLDS, HELD_OUT, DELETED = 7, 2, 3
ROUNDS = 60
#: Contexts are alike if their counts have the same binary logarithm, rounded down.
BUCKETS = 64
#: Ratios of estimates are told apart by their binary logarithm in steps of 1 / FINENESS; class 0 is a ratio of 0.
RATIOS, FINENESS = 4096, 32
LONGS = pa.int64()

BLOCK = "block long, deleted boolean, size long, doc_id array<long>, fold array<long>, text array<string>"
KEYS = "block long, deleted boolean, shard long, keys array<long>, times array<long>"
COUNTS = "block long, deleted boolean, shard long, counts array<long>, total long, distinct long"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def in_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of many texts each; those that the weights are learned on have blocks of their own."""
    block = TaskContext.get().partitionId() << 32
    for batch in blocks(batches, size=BLOCK_SIZE):
        learned_on = batch.column("fold").to_numpy() == DELETED
        for deleted in (False, True):
            part = batch.filter(pa.array(learned_on == deleted))
            if part.num_rows:
                lists = [pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column(c)) for c in ("doc_id", "fold", "text")]
                yield pa.RecordBatch.from_arrays([pa.array([block], LONGS), pa.array([deleted]), pa.array([part.column("text").nbytes], LONGS), *lists],
                                                 names=["block", "deleted", "size", "doc_id", "fold", "text"])
                block += 1


class Tokens(NamedTuple):
    """The tokens of a block: where each text's begin, the different keys of words and pairs in order, and which key each has.

    ``which`` lists the keys of all words, then those of the pairs that these words end. Keys of words are even, those of pairs odd.
    """

    bounds: np.ndarray
    keys: np.ndarray
    which: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def tokens(texts: pa.Array) -> Tokens:
    """Every text's words and one end token."""
    found = [words(text_bytes(part.column("text"))) for part in blocks([pa.RecordBatch.from_arrays([texts], names=["text"])])]
    word = np.concatenate([np.insert(part.hashes, part.bounds[1:], END) for part in found])
    # The token before a text's first is the end of another text, as it should be.
    pair = mix(word * STEPS[0] + np.roll(word, 1) * STEPS[1])
    keys, which = np.unique(np.concatenate((word & ~np.uint64(1), pair | np.uint64(1))), return_inverse=True)
    return Tokens(np.concatenate(([0], np.cumsum(np.concatenate([part.counts + 1 for part in found])))), keys, which)


def training_counts(batches: Iterable[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Each block's keys with their counts in its training texts, in ``2**bits`` shards by the keys' first bits."""
    limits = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    for batch in batches:
        for block, deleted, fold, texts in zip(*(batch.column(c) for c in ("block", "deleted", "fold", "text"))):
            found = tokens(texts.values)
            trained = (fold.values.to_numpy() != HELD_OUT)[found.rows]
            times = np.bincount(found.which, np.tile(trained, 2), len(found.keys)).astype(np.int64)
            cuts = pa.array(np.concatenate(([0], np.searchsorted(found.keys, limits), [len(found.keys)])), pa.int32())
            shards = np.arange(1 << bits)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(shards), block.as_py())), pa.array(np.full(len(shards), deleted.as_py())), pa.array(shards),
                 pa.ListArray.from_arrays(cuts, pa.array(found.keys.view(np.int64))), pa.ListArray.from_arrays(cuts, pa.array(times))],
                names=["block", "deleted", "shard", "keys", "times"])


def added_up(rows: pa.Table) -> pa.Table:
    """A shard's counts over all blocks, for each block's keys; the first row has the numbers of words and of different words."""
    lists = rows.column("keys").combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    keys, which = np.unique(lists.flatten().to_numpy().view(np.uint64), return_inverse=True)
    counts = np.bincount(which, rows.column("times").combine_chunks().flatten().to_numpy(), len(keys)).astype(np.int64)
    own = counts[(keys & np.uint64(1) == 0) & (counts > 0)]
    first = np.arange(len(sizes)) == 0
    offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
    return rows.select(["block", "deleted", "shard"]).append_column("counts", pa.ListArray.from_arrays(offsets, pa.array(counts[which]))).append_column(
        "total", pa.array(first * own.sum())).append_column("distinct", pa.array(first * len(own)))


def block_counts(block: pa.Table, counts: pa.Table) -> tuple[Tokens, np.ndarray]:
    """A block's tokens and the counts of its keys."""
    parts = counts.column("counts").combine_chunks().take(pa.array(np.argsort(counts.column("shard").to_numpy())))
    return tokens(block.column("text")[0].values), parts.flatten().to_numpy()


class Estimates(NamedTuple):
    """For each token: its own smoothed probability, its context's bucket, and how much likelier the pair's estimate makes it."""

    chance: np.ndarray
    bucket: np.ndarray
    ratio: np.ndarray


def estimates(word: np.ndarray, context: np.ndarray, pair: np.ndarray, scale: int) -> Estimates:
    """Estimates from the counts of words, of their contexts and of both together."""
    chance = (word + 1) / scale
    return Estimates(chance, np.log2(context + 1).astype(np.int64), pair / np.maximum(context, 1) / chance)


def gains(found: Estimates, weights: np.ndarray) -> np.ndarray:
    """log10 of how much likelier each token is after its context than by itself; contexts never seen tell nothing."""
    weight = np.where(found.bucket > 0, weights[found.bucket], 0)
    return np.log10(weight * found.ratio + 1 - weight)


def ratio_counts(block: pa.Table, counts: pa.Table, scale: int) -> pa.Table:
    """How many tokens have each bucket and class of ratio, when each text is deleted from the counts that score it."""
    found, n = block_counts(block, counts)
    texts = np.tile(found.rows, 2)
    _, own, times = np.unique(texts * len(n) + found.which, return_inverse=True, return_counts=True)
    word, pair = np.split(n[found.which] - times[own], 2)
    seen = estimates(word, np.roll(word, 1), pair, scale)
    with np.errstate(divide="ignore"):
        steps = np.where(seen.ratio > 0, np.clip(np.rint(FINENESS * np.log2(seen.ratio)) + RATIOS // 2, 1, RATIOS - 1), 0)
    cells, n = np.unique(seen.bucket * RATIOS + steps.astype(np.int64), return_counts=True)
    return pa.table({"cell": pa.array(cells, LONGS), "n": pa.array(n, LONGS)})


def learned_weights(cells: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Each bucket's weight of the pairs' estimates, by expectation-maximisation."""
    table = np.zeros((BUCKETS, RATIOS))
    table.ravel()[cells] = n
    ratio = np.exp2((np.arange(RATIOS) - RATIOS // 2) / FINENESS)
    ratio[0] = 0
    weight = np.full((BUCKETS, 1), 0.5)
    for _ in range(ROUNDS):
        by_pair = weight * ratio / (weight * ratio + 1 - weight)
        won = (table * by_pair).sum(axis=1, keepdims=True)
        weight = np.clip((won + 0.5) / (table.sum(axis=1, keepdims=True) + 1), 1e-6, 1 - 1e-6)
    return weight.ravel()


def block_scores(block: pa.Table, counts: pa.Table, scale: int, weights: np.ndarray) -> pa.Table:
    """The scores of a block's texts."""
    found, n = block_counts(block, counts)
    word, pair = np.split(n[found.which], 2)
    seen = estimates(word, np.roll(word, 1), pair, scale)
    begin = found.bounds[:-1]
    base = np.add.reduceat(np.log10(seen.chance), begin)
    return pa.table({
        "doc_id": block.column("doc_id")[0].values, "held_out": pa.array(block.column("fold")[0].values.to_numpy() == HELD_OUT),
        "n_tokens": pa.array(np.diff(found.bounds), LONGS), "n_known": pa.array(np.add.reduceat(word > 0, begin, dtype=np.int64)),
        "base_score": pa.array(base), "score": pa.array(base + np.add.reduceat(gains(seen, weights), begin))})


def text_scores(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for each row of ``docs``.

    ``base_score`` comes from smoothed word counts alone, ``score`` from the interpolated model;
    both are log10 probabilities of the whole text and its end. One of seven folds by id is held
    out of training. A null text counts as empty; repeated rows each get their row and count
    each; an empty table gives no rows; columns other than ``doc_id`` and ``text`` are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), fold_of(F.col("doc_id"), FOLDS).alias("fold"), "text")
    texts = stored(rows.mapInArrow(in_blocks, BLOCK), "text-blocks")
    size = texts.agg(F.sum("size")).first()[0] or 0
    bits = max(1, (size // COUNTED_TOGETHER).bit_length())
    keys = texts.select("block", "deleted", "fold", "text").mapInArrow(lambda b: training_counts(b, bits), KEYS)
    counts = stored(keys.groupBy("shard").applyInArrow(added_up, COUNTS), "word-and-pair-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    scale = total + distinct + 1

    def by_block(of: str) -> tuple:
        return texts.where(of).groupBy("block"), counts.where(of).select("block", "shard", "counts").groupBy("block")

    one, other = by_block("deleted")
    ratios = one.cogroup(other).applyInArrow(lambda b, c: ratio_counts(b, c, scale), "cell long, n long")
    ratios = ratios.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    weights = learned_weights(ratios.column("cell").to_numpy(), ratios.column("n").to_numpy())
    one, other = by_block("true")
    scores = one.cogroup(other).applyInArrow(lambda b, c: block_scores(b, c, scale, weights), SCORES)
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The language-model score of every document."""
    return text_scores(tables.read_table(spark, folder, "documents"))

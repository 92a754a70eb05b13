"""Character 4-gram language model with interpolated modified Kneser-Ney smoothing.

Texts are read as UTF-8 bytes without case, so every letter of every script has symbols of
its own and a 4-gram is a 32-bit number. The n-gram counts are Spark tables; joins of n-grams
with their contexts and their shorter endings give the interpolated probabilities.

The orders below the highest have at most 2**24 entries and go to the tasks whole. Of the
4-grams only those of a minimum relative frequency do, which bounds their number. Rarer
ones are looked up by a join, so each 4-gram has its own probability however large the
corpus is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.storage import stored
from meterline.llm.textblocks import PADDING, TextBlock, blocks, tallied, text_bytes

ORDER = 4
SYMBOL_BITS = 8
SYMBOLS = 1 << SYMBOL_BITS
#: 4-grams at least this frequent are sent to the tasks: at most 1 / LEAST_SHARE.
LEAST_SHARE = 1 / (1 << 21)
#: Counts that a task holds before it passes them on.
MOST_HELD = 4_000_000


def symbol_table() -> np.ndarray:
    """Every byte is its own symbol, but white space is 0, letters A-Z have no case and digits are alike."""
    table = np.arange(SYMBOLS)
    table[: ord(" ") + 1] = 0
    table[ord("0"):ord("9") + 1] = ord("0")
    table[ord("A"):ord("Z") + 1] += 32
    return table.astype(np.uint32)


SYMBOL_OF = symbol_table()


def grams(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The 4-gram ending at every byte, and which of them count: those of the text and of one end mark."""
    symbols = np.concatenate((np.zeros(ORDER - 1, np.uint32), SYMBOL_OF[block.data]))
    size = len(block.data)
    keys = symbols[:size].copy()
    for j in range(1, ORDER):
        keys <<= SYMBOL_BITS
        keys |= symbols[j:j + size]
    counted = np.ones(size, bool)
    for j in range(1, len(PADDING)):
        counted[block.offsets[1:] - j] = False
    return keys, counted


def added_up(counts: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Rows ``gram, n`` of a task's counts, added up as far as memory for them is set aside."""
    def total() -> tuple[np.ndarray, np.ndarray]:
        keys, times = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(keys)
        found, repeats = tallied(keys)
        return found, np.add.reduceat(times[order], np.cumsum(repeats) - repeats) if len(found) else times

    def rows() -> pa.RecordBatch:
        keys, times = total()
        return pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(times, pa.int64())], names=["gram", "n"])

    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    for part in counts:
        held.append(part)
        size += len(part[0])
        if size >= MOST_HELD:
            held = [total()]
            size = len(held[0][0])
            if size >= MOST_HELD // 2:
                yield rows()
                held, size = [], 0
    if held:
        yield rows()


def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's 4-gram counts."""
    def counts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in blocks(batches):
            keys, counted = grams(text_bytes(batch.column("text")))
            yield tallied(keys[counted])

    yield from added_up(counts())


def gram_counts(texts: DataFrame) -> DataFrame:
    """``gram, n`` over all rows of ``texts`` (column ``text``)."""
    counts = texts.select("text").mapInArrow(count_batches, "gram long, n long")
    return counts.groupBy("gram").agg(F.sum("n").alias("n"))


def discounts(n1: float, n2: float, n3: float, n4: float) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts of entries seen once, twice and more often, from how many have each count."""
    if not (n1 and n2 and n3):
        return 0.5, 0.75, 1.0
    share = n1 / (n1 + 2 * n2)
    raw = 1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3
    return tuple(min(max(d, 0.1), most) for d, most in zip(raw, (0.95, 1.9, 2.85)))


class Level(NamedTuple):
    """One order of the model as sorted arrays: entries with probabilities, contexts with back-off weights."""

    keys: np.ndarray
    chance: np.ndarray
    contexts: np.ndarray
    weights: np.ndarray


def looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    """Values of the wanted keys by binary search in the sorted ``keys``."""
    if not len(keys):
        return np.full(len(wanted), missing)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


def ending_of(grams: np.ndarray, symbols: int) -> np.ndarray:
    """The last ``symbols`` symbols of each n-gram."""
    return grams & np.uint32((1 << (SYMBOL_BITS * symbols)) - 1)


class Model(NamedTuple):
    """Levels from single symbols up to 4-grams; of these, the rare ones are elsewhere unless it is ``complete``."""

    levels: tuple[Level, ...]
    complete: bool = True

    def chance(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Probability of each n-gram's last symbol after the ones before it."""
        if order == 0:
            return np.full(len(grams), 1 / SYMBOLS)
        level = self.levels[order - 1]
        found = looked_up(level.keys, level.chance, grams, -1.0)
        rest = np.flatnonzero(found < 0)
        if len(rest):
            unseen = grams[rest]
            weight = looked_up(level.contexts, level.weights, unseen >> SYMBOL_BITS, 1.0)
            found[rest] = weight * self.chance(ending_of(unseen, order - 1), order - 1)
        return found

    def maybe_rare(self, grams: np.ndarray) -> np.ndarray:
        """Positions of 4-grams that may be among the rare ones: not at hand, but begun and ended like known ones."""
        if self.complete:
            return np.empty(0, np.int64)
        top, below = self.levels[-1], self.levels[-2]
        at = np.flatnonzero(looked_up(top.keys, top.chance, grams, -1.0) < 0)
        at = at[looked_up(top.contexts, top.weights, grams[at] >> SYMBOL_BITS, -1.0) >= 0]
        return at[looked_up(below.keys, below.chance, ending_of(grams[at], ORDER - 1), -1.0) >= 0]

    def log10_sums(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """log10 probability of each text as far as 4-grams are at hand, its number of symbols with the end mark, and
        its 4-grams that may be among the rare ones."""
        keys, counted = grams(block)
        different, which = np.unique(keys, return_inverse=True)
        logs = np.log10(self.chance(different))[which]
        logs[~counted] = 0
        rare = np.zeros(len(different), bool)
        rare[self.maybe_rare(different)] = True
        at = np.flatnonzero(rare[which] & counted)
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(at, block.offsets), pa.int32()), pa.array(keys[at].astype(np.int64)))
        return block.sums(logs), np.diff(block.offsets) - (len(PADDING) - 1), lists


def endings(key: F.Column, symbols: int) -> F.Column:
    """The last ``symbols`` symbols of an n-gram."""
    return key.bitwiseAND(F.lit((1 << (SYMBOL_BITS * symbols)) - 1))


def in_order(rows: DataFrame, key: str, value: str) -> tuple[np.ndarray, np.ndarray]:
    """Two columns as arrays, in the order of the first."""
    found = rows.select(key, value).toArrow()
    keys = found.column(key).to_numpy().astype(np.uint32)
    order = np.argsort(keys)
    return keys[order], found.column(value).to_numpy()[order]


def interpolated(counts: DataFrame, least_share: float = LEAST_SHARE) -> tuple[Model, DataFrame]:
    """The model from ``gram, n`` counts, each order joined with its contexts and the order below.

    The second result has the 4-grams rarer than ``least_share``, which the model lacks:
    ``gram`` and ``gain``, log10 of how much likelier it is than the model says.
    """
    observed = {ORDER: counts}
    for k in range(ORDER - 1, 0, -1):
        observed[k] = observed[k + 1].groupBy(endings(F.col("gram"), k).alias("gram")).agg(F.count("*").alias("n"))
    least = least_share * (counts.agg(F.sum("n")).first()[0] or 0)
    lower = counts.sparkSession.range(1).select(F.lit(0).cast("long").alias("ending"), F.lit(1 / SYMBOLS).alias("below"))
    levels = []
    for k in range(1, ORDER + 1):
        times = observed[k].agg(*(F.count_if(F.col("n") == c) for c in (1, 2, 3, 4))).first()
        one, two, more = discounts(*times)
        off = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        rows = observed[k].select("gram", "n", off.alias("off"), F.shiftright("gram", SYMBOL_BITS).alias("context"),
                                  endings(F.col("gram"), k - 1).alias("ending"))
        contexts = stored(rows.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("weight")),
                          "ngram-contexts")
        chance = (F.col("n") - F.col("off")) / F.col("total") + F.col("weight") * F.col("below")
        level = stored(rows.join(contexts, "context").join(lower, "ending")
                       .select("gram", "n", chance.alias("chance"), (F.col("weight") * F.col("below")).alias("unseen")), "ngram-order")
        lower = level.select(F.col("gram").alias("ending"), F.col("chance").alias("below"))
        at_hand = level.where(F.col("n") >= least) if k == ORDER else level
        levels.append(Level(*in_order(at_hand, "gram", "chance"), *in_order(contexts, "context", "weight")))
    rare = level.where(F.col("n") < least).select("gram", F.log10(F.col("chance") / F.col("unseen")).alias("gain"))
    return Model(tuple(levels), rare.isEmpty()), rare


def with_rare_grams(scored: DataFrame, rare: DataFrame, symbols: str) -> DataFrame:
    """``log10_perplexity`` of each ``row`` with the gains of the rare 4-grams that it lists in ``rare``."""
    listed = scored.select("row", F.col(symbols).alias("symbols"), F.explode("rare").alias("gram")).join(rare, "gram")
    gains = listed.groupBy("row").agg((F.sum("gain") / F.first("symbols")).alias("gain"))
    exact = F.col("log10_perplexity") - F.coalesce("gain", F.lit(0.0))
    return scored.join(gains, "row", "left").withColumn("log10_perplexity", exact).drop("row", "rare", "gain")

"""Language identification: sparse multinomial logistic regression on TF-IDF of character 3-grams.

Trained with follow-the-regularised-leader (per-weight learning rates, elastic-net
penalties) on a bounded sample of labelled text; document frequencies come from all
labelled text. A temperature fitted on a part of the sample held back calibrates the scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import tables
from meterline.llm.sampling import within_budget
from meterline.llm.textblocks import PADDING, TextBlock, blocks, fold_of, tallied, text_bytes

SYMBOL_BITS = 6
FEATURE_BITS = 3 * SYMBOL_BITS
FEATURES = 1 << FEATURE_BITS
#: Characters of training text for each language.
SAMPLE_CHARACTERS = 2_000_000
EPOCHS = 3
RATE, SMOOTHING, L1, L2 = 0.5, 1.0, 1e-3, 1e-3
#: TF-IDF values are multiplied by this, so that a usual text's values add up to some tens.
SCALE = 10.0
UNKNOWN = "und"

ASCII_LETTER = np.zeros(256, np.int64)
for first in b"aA":
    ASCII_LETTER[first:first + 26] = 1


def symbol_table() -> np.ndarray:
    """White space is 0, letters 1-26 without case, digits 27, other ASCII 28-43, bytes of other letters 44-63."""
    byte = np.arange(256)
    table = np.where(byte < 128, 28 + byte % 16, 44 + byte % 20)
    table[: ord(" ") + 1] = 0
    table[ord("0"):ord("9") + 1] = 27
    for first in "aA":
        table[ord(first):ord(first) + 26] = np.arange(1, 27)
    return table.astype(np.int32)


SYMBOL_OF = symbol_table()


def features(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The character 3-gram ending at each byte, and which of them count: those of the text and of one end mark."""
    symbols = np.concatenate((np.zeros(2, np.int32), SYMBOL_OF[block.data]))
    keys = (symbols[:-2] << 2 * SYMBOL_BITS) | (symbols[1:-1] << SYMBOL_BITS) | symbols[2:]
    counted = np.ones(len(keys), bool)
    for j in range(1, len(PADDING)):
        counted[block.offsets[1:] - j] = False
    return keys, counted


def count_rows(total: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The entries above zero as rows ``gram, n``."""
    seen = np.flatnonzero(total)
    for a in range(0, len(seen), 100_000):
        part = seen[a:a + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array(total[part])], names=["gram", "n"])


def document_frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of a task's texts each 3-gram occurs; key -1 counts the texts."""
    total, texts = np.zeros(FEATURES, np.int64), 0
    for batch in blocks(batches):
        block = text_bytes(batch.column("text"))
        keys, counted = features(block)
        rows = np.repeat(np.arange(batch.num_rows, dtype=np.int64), np.diff(block.offsets))
        once, _ = tallied(((rows << FEATURE_BITS) | keys)[counted])
        seen, times = tallied(once & (FEATURES - 1))
        total[seen] += times
        texts += batch.num_rows
    yield pa.RecordBatch.from_pydict({"gram": [-1], "n": [texts]})
    yield from count_rows(total)


def term_frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's 3-grams with their share of the text."""
    for batch in blocks(batches):
        block = text_bytes(batch.column("text"))
        keys, counted = features(block)
        found = []
        for a, b in zip(block.offsets, block.offsets[1:]):
            grams, times = tallied(keys[a:b][counted[a:b]])
            found.append((grams, (times / max(times.sum(), 1)).astype(np.float32)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), pa.array([x[0] for x in found], pa.list_(pa.int32())),
             pa.array([x[1] for x in found], pa.list_(pa.float32()))], names=["lang", "grams", "shares"])


def softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


class Leader:
    """Follow-the-regularised-leader state for one weight per feature and class; the last feature is the bias."""

    def __init__(self, classes: int) -> None:
        self.pull = np.zeros((FEATURES + 1, classes))
        self.squares = np.zeros((FEATURES + 1, classes))

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        """The weights that minimise the regularised loss so far; small pulls give exact zeros."""
        pull = self.pull[at]
        slope = (SMOOTHING + np.sqrt(self.squares[at])) / RATE + L2
        return np.where(np.abs(pull) <= L1, 0.0, (np.sign(pull) * L1 - pull) / slope)

    def learn(self, at: np.ndarray, values: np.ndarray, answer: int) -> None:
        now = self.weights(at)
        error = softmax(values @ now)
        error[answer] -= 1
        gradient = values[:, None] * error
        squares = self.squares[at]
        self.pull[at] += gradient - (np.sqrt(squares + gradient**2) - np.sqrt(squares)) / RATE * now
        self.squares[at] = squares + gradient**2


class Classifier(NamedTuple):
    """Languages, a weight per 3-gram and language (IDF and temperature folded in), and biases."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray

    def chances(self, block: TextBlock) -> np.ndarray:
        """Calibrated probability of each language for each text."""
        keys, counted = features(block)
        values = self.weights[keys]
        values[~counted] = 0
        lengths = np.diff(block.offsets) - (len(block.offsets) > 1) * 2
        sums = np.add.reduceat(values, block.offsets[:-1], axis=0, dtype=np.float64)
        return softmax(sums / lengths[:, None] + self.bias)


def trained(labelled: DataFrame) -> Classifier:
    """Fit on ``text, lang`` rows (``doc_id`` only picks the sample)."""
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = labelled.select("text").mapInArrow(document_frequencies, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    found = counts.toArrow()
    grams, times = found.column("gram").to_numpy(), found.column("n").to_numpy()
    texts = int(times[grams < 0].sum())
    frequency = np.zeros(FEATURES)
    frequency[grams[grams >= 0]] = times[grams >= 0]
    rarity = SCALE * (np.log((1 + texts) / (1 + frequency)) + 1)
    sample = within_budget(labelled, "lang", SAMPLE_CHARACTERS).select("lang", "text").mapInArrow(
        term_frequencies, "lang string, grams array<int>, shares array<float>").toArrow()
    answers = sample.column("lang").to_pylist()
    languages = tuple(sorted(set(answers)))
    if not languages:
        return Classifier((), np.zeros((FEATURES, 1), np.float32), np.zeros(1))
    order = np.random.default_rng(7).permutation(len(answers))
    rows = []
    for grams, shares in zip(sample.column("grams").combine_chunks(), sample.column("shares").combine_chunks()):
        at = np.append(grams.values.to_numpy(), FEATURES)
        rows.append((at, np.append(shares.values.to_numpy() * rarity[at[:-1]], 1.0)))
    held_back, learned = order[: len(order) // 5], order[len(order) // 5:]
    leader = Leader(len(languages))
    for _ in range(EPOCHS):
        for i in learned:
            leader.learn(*rows[i], languages.index(answers[i]))
    weights = leader.weights(slice(None))
    scale = 1.0
    if len(held_back):
        logits = np.array([rows[i][1] @ weights[rows[i][0]] for i in held_back])
        right = np.array([languages.index(answers[i]) for i in held_back])
        losses = {s: -np.log(softmax(logits * s)[np.arange(len(right)), right] + 1e-12).mean() for s in np.geomspace(0.05, 20, 121)}
        scale = min(losses, key=losses.get)
    return Classifier(languages, (weights[:-1] * rarity[:, None] * scale).astype(np.float32), weights[-1] * scale)


def predicted(docs: DataFrame, model: Classifier) -> DataFrame:
    """``doc_id, held_out, lang_pred, score``; only the text decides the prediction."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in blocks(batches):
            texts = batch.column("text")
            block = text_bytes(texts)
            chances = model.chances(block)
            lettered = block.sums(ASCII_LETTER[block.data]) > 0
            for i in np.flatnonzero(~lettered):
                lettered[i] = any(map(str.isalpha, texts[i].as_py() or ""))
            lettered &= bool(model.languages)
            best = np.where(lettered, chances.argmax(axis=1), len(model.languages))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(names[best], pa.string()),
                 pa.array(np.where(lettered, chances.max(axis=1), 0.0))], names=["doc_id", "held_out", "lang_pred", "score"])

    return docs.select("doc_id", "held_out", "text").mapInArrow(
        predict, "doc_id long, held_out boolean, lang_pred string, score double")


def identified(docs: DataFrame) -> DataFrame:
    """The predicted language of every document of ``docs`` (``doc_id``, ``text``, ``lang``).

    One of three folds by id is held out of training. Text that is null or has no letter is
    ``und`` with score 0; rows with a null ``lang`` don't train; repeated rows each get their
    row; an empty table gives no rows; further columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", "lang", (fold_of(F.col("doc_id"), 3) == 1).alias("held_out"))
    return predicted(rows, trained(rows.where("NOT held_out")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    return identified(tables.read_table(spark, folder, "documents"))

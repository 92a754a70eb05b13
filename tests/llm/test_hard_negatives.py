"""Hard negatives against scoring every pair of small made-up vectors."""

import math
import random

import pytest

from meterline.llm import hard_negatives as mining

SCHEMA = "id long, label int, vector array<float>, score double"


def vectors(count, seed, width=6):
    rng = random.Random(seed)
    return [(i, rng.choice([0, 0, 0, 1, 2]), [rng.gauss(0, 1) for _ in range(width)]) for i in range(count)]


def expected(rows, every, positives, negatives, scale):
    sound = [(i, label, [math.floor(x * scale) for x in v]) for i, label, v in rows
             if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    result = []
    for at, (anchor, label, vector) in enumerate(sound):
        if anchor % every:
            continue
        others = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for k, (i, other, v) in enumerate(sound) if k != at)
        for score, positive, _ in [o for o in others if o[2] == label][:positives]:
            window = [(i, -s) for s, i, other in others if other != label and 50 * -score <= 100 * -s <= 95 * -score]
            result += [(anchor, positive, n, i, -score, s) for n, (i, s) in enumerate(window[:negatives], 1)]
    return sorted(result)


def mined(spark, rows, **options):
    frame = spark.createDataFrame([(*r, 0.5) for r in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, mining.hard_negatives(frame, mining.F.col("id") % 10 == 0, **options).collect()))


@pytest.mark.parametrize("block_size", [7, 10_000])
def test_equals_scoring_every_pair(spark, monkeypatch, block_size):
    monkeypatch.setattr(mining, "GROUP_SIZE", 9)
    rows = [(i, label, [round(x * 4) / 4 for x in v]) for i, label, v in vectors(200, 3)]
    rows += [(i + 1000, 1, rows[10][2]) for i in range(50)]  # one common vector
    rows += [(2000, None, [1.0] * 6), (2010, 1, None), (2020, 1, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (2030, 0, [float("nan")] * 6),
             (2040, 0, [float("inf")] * 6), (None, 1, [1.0] * 6), (2050, 2, []), (2060, 2, [1.0, 2.0]), rows[20], rows[20]]
    assert mined(spark, rows, scale=4, block_size=block_size) == expected(rows, 10, 5, 3, 4)


def test_search_stops_before_the_end_of_its_lists():
    rows = vectors(4000, 4, width=3)
    lists = mining.SortedLists([r[0] for r in rows], [r[0] for r in rows], [mining.np.floor(256 * mining.np.array(r[2])).astype(int) for r in rows])
    read = []

    class Watched(mining.np.ndarray):
        def __getitem__(self, key):
            if isinstance(key, int):
                read.append(key)
            return super().__getitem__(key)

    lists.values = lists.values.view(Watched)
    anchor = lists.vectors[5]
    best = lists.search(anchor, 5, mining.np.array([-(2**62)]), mining.np.array([2**62]), 5)
    scores = lists.vectors @ anchor
    assert sorted(best.scores, reverse=True) == sorted((s for i, s in enumerate(scores) if i != 5), reverse=True)[:5]
    assert max(min(k, 4000 - k) for k in read) < 2000


def test_empty_table_and_lonely_labels(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(10, 1, [1.0, 2.0]), (11, 2, [1.0, 2.0])]) == []

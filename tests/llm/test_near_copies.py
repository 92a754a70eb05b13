"""Which of several near-equal texts stay."""

import random

import pyarrow as pa
from meterline.llm import jaccard_join


def numbered(start, count=100):
    return [f"word{start + i}" for i in range(count)]


def test_rows_without_or_with_repeated_ids_stay_if_their_texts_differ(spark):
    one, two, three = (" ".join(numbered(n)) for n in (0, 1000, 2000))
    rows = [(None, one), (None, two), (None, two), (5, three), (5, " ".join(numbered(3000))), (4, three), (None, three)]
    kept = jaccard_join.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted([(None, one), (None, two), (4, three), rows[4]], key=str)


def test_full_tables_cost_time_but_no_links(spark, monkeypatch):
    rows = [(i, " ".join(numbered(i % 7 * 1000 + i % 3, 120))) for i in range(60)] + [(100, " "), (100, " "), (101, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = sorted(map(tuple, jaccard_join.similarity_classes(docs).collect()))
    assert {r[2] for r in found} == {*range(7), 100, 101}
    monkeypatch.setattr(jaccard_join, "MARKS", 64)
    assert sorted(map(tuple, jaccard_join.similarity_classes(docs).collect())) == found
    assert sorted(r.doc_id for r in jaccard_join.one_of_each(docs).collect()) == [*range(7), 100, 100, 101]


def test_a_set_meets_its_partner_once_and_not_around_every_stray_key(spark):
    """Sets 100 and 101 share 60 keys; each of the sets 0 to 9 shares 40 others with its own twin, and one key with both."""
    rows = [(key, name, 400) for name in (100, 101) for key in range(60)]
    rows += [(key, name, 400) for i in range(10) for name in (i, 200 + i) for key in (i, *range(1000 * i + 1000, 1000 * i + 1040))]
    met = jaccard_join.neighbourhoods(spark.createDataFrame(rows, "shingle long, set_id long, size long"), 80).collect()
    assert sorted((r.centre, r.set_id) for r in met) == sorted([(100, 100), (100, 101), *((i, name) for i in range(10) for name in (i, 200 + i))])


def test_texts_travel_in_less_room_than_their_shingles():
    text = " ".join(numbered(0, 2000))
    batch = pa.RecordBatch.from_pydict({"text": [text, None]})
    packed = pa.Table.from_batches(jaccard_join.packed_texts([batch], 5))
    assert sum(len(p) for p in packed.column("packed").to_pylist()) < 8 * 2000 / 2


def test_edited_copies_with_a_common_passage_fall_into_the_classes_of_all_pairs(spark):
    chance = random.Random(7)
    passage, texts = numbered(0, 12), []
    for i in range(25):
        own = numbered(1000 * i + 1000, chance.randint(30, 250))
        for _ in range(chance.randint(1, 4)):
            edited = list(own)
            for _ in range(chance.randint(0, 5)):
                edited[chance.randrange(len(edited))] = f"edit{chance.random()}"
            at = chance.randrange(len(edited))
            texts.append([*edited[:at], *passage, *edited[at:]])
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    least = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b):
                least = [min(least[i], least[j]) if c in (least[i], least[j]) else c for c in least]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.component_id for r in jaccard_join.similarity_classes(docs, 5, 80).collect()}
    assert len(set(least)) < len(least) and found == dict(enumerate(least))

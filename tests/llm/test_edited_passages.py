"""Benchmark passages with one word changed."""

from meterline.llm import decontamination


def test_passages_with_a_changed_word_are_all_found(spark):
    items = [[f"w{i}x{n}" for n in range(59)] for i in range(1500)]
    edited = [[*item[:30], "changed", *item[31:]] for item in items]
    tables = [spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], f"{name} long, text string")
              for name, rows in (("doc_id", edited), ("item_id", items))]
    found = decontamination.leaked_items(*tables).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(1500)]


def test_leading_shingles_are_those_of_few_items(spark):
    # Twenty items share eight shingles of little weight and have four heavy ones each.
    rows = [(i, s, 0.1) for i in range(20) for s in range(8)] + [(i, 100 * i + s, 3.0) for i in range(20) for s in range(10, 14)]
    leading = decontamination.leading_shingles(spark.createDataFrame(rows, "item_id long, shingle long, weight double")).collect()
    assert sorted((r.item_id, r.shingle) for r in leading) == [(i, 100 * i + 10) for i in range(20)]


def test_texts_that_share_only_a_common_phrase_hold_no_item(spark):
    phrase = "as has been said so many times before in this very place"
    items = [(i, f"{phrase} " + " ".join(f"w{i}x{n}" for n in range(30))) for i in range(50)]
    docs = [(i, f"{phrase} " + " ".join(f"v{i}x{n}" for n in range(30))) for i in range(50)] + [(50, items[7][1])]
    found = decontamination.leaked_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(50, 7)]

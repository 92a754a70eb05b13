"""The licence of every file of a source tree.

Whole files, their headers and their single lines are compared with the full texts, the
standard headers and short notices of known licences by the cosine of their TF-IDF vectors.
A file without a licence of its own takes that of the nearest directory above it that has a
licence file. All of it is DataFrame operations.
"""

from __future__ import annotations

import math
from collections import defaultdict
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.storage import stored
from meterline.operators.joins import bounded_broadcast

LEAST_SIMILARITY = 0.6
#: Full texts as ``<licence>.txt`` and standard headers as ``<licence>.header.txt``.
TEXTS = Path(__file__).with_name("licence_texts")
#: Short notices and titles by which files name a licence.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, version 2.0"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("CC-BY-4.0", "Licensed under Creative Commons Attribution CC BY 4.0"),
    ("CC-BY-4.0", "Attribution 4.0 International"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Attribution-NonCommercial 4.0 International"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "Attribution-ShareAlike 4.0 International"),
]
#: Words common in any text; the search for licences does without them where it can.
ORDINARY = set("a an and are as at be best by do for from he here in is it mit no of on only or rest than that the then this to "
               "under vi was what when with".split())
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)(\.[a-z]+)?$"
#: The comments a file begins with.
COMMENTS = r"\A(?:\s*+(?:/\*(?s:.*?)\*/|<!--(?s:.*?)-->|(?:#|//|--|;|%)[^\n]*+))++"
PARAGRAPH = r"\A\s*+(?:[^\n]*[^\s][^\n]*+\n?+)++"
UNIT = ["text_key", "unit"]


def term_list(text: Column) -> Column:
    """Lower-case terms; dots and hyphens stay inside of them, and an SPDX line with its licence is one term."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"spdx-license-identifier: ?[a-z0-9.-]+|[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), F.lit(0))


def weighed(terms: DataFrame, keys: list[str], rarity: DataFrame, rarest: float) -> DataFrame:
    """TF-IDF weight of every term of each unit, divided by the unit's length as a vector."""
    counts = terms.groupBy(*keys, "term").agg(F.count("*").alias("n")).join(rarity, "term", "left")
    value = (1 + F.log("n")) * F.coalesce("rarity", F.lit(rarest))
    lengths = counts.groupBy(*keys).agg(F.sqrt(F.sum(value * value)).alias("length"))
    return counts.join(lengths, keys).select(*keys, "term", (value / F.col("length")).alias("weight"))


def templates() -> list[tuple[int, str, str]]:
    """``template, licence, text`` of all full texts, headers and notices."""
    files = [(path.name.removesuffix(".txt").removesuffix(".header"), path.read_text("utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
    spdx = [(name, f"SPDX-License-Identifier: {name}{version}") for name in sorted({name for name, _ in [*NOTICES, *files]})
            for version in (("", "-only", "-or-later") if "GPL" in name else ("",))]
    return [(n, *known) for n, known in enumerate([*NOTICES, *files, *spdx])]


def telling_terms(known: list[tuple[int, str, float]]) -> list[str]:
    """Terms of which a text has at least one if it is similar enough to any template.

    Ordinary words, then the terms that most templates share, are left out as long as their part
    of the template's unit vector is shorter than the least similarity: a text with no other
    term in common can't reach it.
    """
    shared, by_template = defaultdict(int), defaultdict(list)
    for template, term, weight in known:
        shared[term] += 1
        by_template[template].append((term, weight))
    telling = set()
    for terms in by_template.values():
        left_out = 0.0
        for term, weight in sorted(terms, key=lambda t: (t[0] not in ORDINARY, -shared[t[0]], t[0])):
            if math.sqrt(left_out + weight * weight) < LEAST_SIMILARITY - 1e-6:
                left_out += weight * weight
            else:
                telling.add(term)
    return sorted(telling)


def may_be_similar(terms: Column, rarity: dict[str, float], rarest: float) -> Column:
    """Whether known terms make up enough of a unit's vector, if each other term counts as if it came once."""
    different = F.array_distinct(terms)
    found = F.array_intersect(different, F.array(*map(F.lit, rarity)))
    rarities = F.create_map(*(F.lit(x) for pair in rarity.items() for x in pair))
    times = lambda term: F.size(terms) - F.size(F.array_remove(terms, term))
    part = F.aggregate(found, F.lit(0.0), lambda total, term: total + F.pow((1 + F.log(times(term))) * rarities[term], F.lit(2.0)))
    least = (LEAST_SIMILARITY - 1e-6) ** 2
    return part * (1 - least) >= least * (F.size(different) - F.size(found)) * rarest ** 2


def own_licences(files: DataFrame) -> DataFrame:
    """``text_key, licence, similarity`` of the texts that are, or name, a licence."""
    spark = files.sparkSession
    given = templates()
    terms = stored(spark.createDataFrame(given, "template int, licence string, text string").select(
        "template", "licence", F.explode(term_list(F.col("text"))).alias("term")), "licence-terms")
    rarity = terms.groupBy("term").agg(F.log(1 + len(given) / F.count_distinct("template")).alias("rarity"))
    rarity = F.broadcast(stored(rarity, "term-rarity"))
    rarities = dict(rarity.collect())
    rarest = math.log(1 + len(given))
    known = stored(weighed(terms, ["template", "licence"], rarity, rarest).withColumnRenamed("weight", "known"), "licence-vectors")
    telling = F.array(*map(F.lit, telling_terms([(r.template, r.term, r.known) for r in known.collect()])))

    texts = files.where(F.arrays_overlap(term_list(F.col("text")), telling)).select("text", F.xxhash64("text").alias("text_key"))
    comments = F.regexp_extract("text", COMMENTS, 0)
    header = F.when(comments != "", comments).otherwise(F.regexp_extract("text", PARAGRAPH, 0))
    units = texts.dropDuplicates(["text_key"]).select(
        "text_key", F.posexplode(F.concat(F.array("text", header), F.split("text", "\n"))).alias("unit", "said"))
    listed = units.select(*UNIT, F.explode(F.array(term_list(F.col("said")))).alias("terms")).where(F.arrays_overlap("terms", telling))
    listed = listed.where(may_be_similar(F.col("terms"), rarities, rarest))
    ours = weighed(stored(listed.select(*UNIT, F.explode("terms").alias("term")), "licence-candidates"), UNIT, rarity, rarest)
    similar = ours.join(F.broadcast(known), "term").groupBy(*UNIT, "template", "licence").agg(
        F.sum(F.col("weight") * F.col("known")).alias("similarity"))
    best = F.max(F.struct("similarity", "licence")).alias("best")
    return similar.where(F.col("similarity") >= LEAST_SIMILARITY).groupBy("text_key").agg(best).select(
        "text_key", "best.licence", "best.similarity")


def directory(path: Column) -> Column:
    """The directory that holds a file; empty at the root."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def nearest_above(files: DataFrame, licences: DataFrame) -> DataFrame:
    """``directory, inherited, inherited_from``: the closest licence file of each directory or those above it."""
    given = licences.where(F.col("path").rlike(LICENCE_FILE)).groupBy(directory(F.col("path")).alias("above")).agg(
        F.min(F.struct("path", "licence")).alias("given"))
    places = files.select(directory(F.col("path")).alias("directory")).where("directory IS NOT NULL").distinct()
    parts = F.split("directory", "/")
    steps = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    above = places.select("directory", F.explode(F.array_distinct(steps)).alias("above")).join(given, "above")
    return above.groupBy("directory").agg(F.max_by("given", F.length("above")).alias("given")).select(
        "directory", F.col("given.licence").alias("inherited"), F.col("given.path").alias("inherited_from"))


def file_licences(files: DataFrame) -> DataFrame:
    """``files`` without their text, with ``licence``, ``similarity`` and ``inherited_from``.

    ``files`` has ``path`` (parted by slashes) and ``text``. A null text has no licence of its
    own, a null path no directory; files without any licence get nulls. Every row is judged by
    its own text, also where paths repeat. Columns named like a result are replaced.
    """
    results = ["licence", "similarity", "inherited_from"]
    own = bounded_broadcast(stored(own_licences(files), "own-licences"))
    rows = files.drop(*results).withColumn("text_key", F.xxhash64("text")).withColumn("__directory", directory(F.col("path"))).drop("text")
    judged = stored(rows.join(own, "text_key", "left").drop("text_key"), "judged-files")
    above = nearest_above(files, judged.where("licence IS NOT NULL")).withColumnRenamed("directory", "__directory")
    joined = judged.join(bounded_broadcast(stored(above, "inherited-licences")), "__directory", "left")
    inherits = F.col("licence").isNull()
    return joined.withColumn("inherited_from", F.when(inherits, F.col("inherited_from"))).withColumn(
        "licence", F.coalesce("licence", "inherited")).select(*[c for c in files.columns if c not in ("text", *results)], *results)

"""Trip versions: all landings at once equal landing by landing, as a plain replay in Python tells them."""

from pyspark.sql import functions as F

from meterline import tables
from meterline.plans import trip_history as th


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_versions_equal_a_plain_replay_and_batches_load_into_the_stored_history(spark, odd, tmp_path):
    window = F.col("source_file").rlike("_2020-0[3-7]")
    green, yellow = (t(spark, odd).where(window) for t in (tables.green, tables.yellow))
    said = th.landed_versions(green, yellow, tables.payments(spark, odd))
    whole = th.versions(said)

    current, expected = {}, []
    for row in sorted(said.collect(), key=lambda r: r.valid_from):
        *values, start = tuple(row)
        if values[0] in current and current[values[0]][0] == values:
            continue
        if values[0] in current:
            expected.append((*current[values[0]][0], current[values[0]][1], start))
        current[values[0]] = (values, start)
    expected += [(*values, start, None) for values, start in current.values()]
    assert _rows(whole) == sorted(expected, key=str)
    assert any(r[-1] is not None for r in expected)

    times = sorted(r[0] for r in said.select("valid_from").distinct().collect())
    table = th.history_table(spark, str(tmp_path / "t"), whole.schema)
    table.overwrite(th.versions(said.where(F.col("valid_from") < F.lit(times[-2]))))
    for time in (times[-2], times[-1], times[-1]):
        th.load_batch(table, said.where(F.col("valid_from") == F.lit(time)))
    assert _rows(table.rows()) == _rows(whole)

"""Clean readings and totals kept from a stream: corrections that move a reading, replays and compaction."""

from __future__ import annotations

import datetime as dt

from cuenca.schemas import RAW
from cuenca.session import work_dir
from cuenca.streaming import readings as RS
from cuenca.streaming.upsert import compact, write_batch


def reading(reading_id, day, litres, loaded, use="residential"):
    return (reading_id, 1, 7, "Roma", "Centro", dt.date.fromisoformat(day), use, litres, dt.datetime.fromisoformat(loaded))


def test_correction_that_moves_the_only_reading_of_a_year(spark):
    base = work_dir(spark, "moved")
    source, table, totals = f"{base}/source", f"{base}/readings", f"{base}/totals"
    arrivals = [
        [reading(1, "2020-03-01", 5000, "2020-04-01"), reading(2, "2021-03-01", 1000, "2021-04-01")],
        [reading(1, "2021-03-02", 7000, "2021-05-01"), reading(3, "2021-03-02", -1, "2021-05-01")],
    ]
    for i, rows in enumerate(arrivals):
        spark.createDataFrame(rows, RAW["readings"]).write.parquet(f"{source}/arrival-{i}")
        RS.run_clean_readings_stream(spark, f"{source}/*", table, f"{base}/quarantine", f"{base}/checkpoint", totals)

    def stored():
        clean = sorted((r["reading_id"], r["year"], r["volume_l"]) for r in RS.read_clean(spark, table).collect())
        return clean, [(r["year"], r["bimester"], r["total_m3"], r["readings"]) for r in RS.read_totals(spark, totals).collect()]

    want = [(1, 2021, 7000), (2, 2021, 1000)], [(2021, 2, 8.0, 2)]
    assert stored() == want
    assert {r["batch"] for r in spark.read.parquet(table).select("batch").collect()} == {0, 1}
    assert [r["reading_id"] for r in spark.read.parquet(f"{base}/quarantine").collect()] == [3]

    # the last batch again, as after a crash between its two writes
    write_batch(RS.batch_updates(spark.createDataFrame(arrivals[1], RAW["readings"])), table, 1)
    RS.refresh_totals(spark, table, totals, 1)
    assert stored() == want

    compact(spark, table, ["reading_id"], "loaded_at", f"{base}/compacted")
    assert spark.read.parquet(f"{base}/compacted").count() == 2
    assert sorted(RS.read_clean(spark, f"{base}/compacted").collect()) == sorted(RS.read_clean(spark, table).collect())


def test_touched_totals_are_found_once(spark, monkeypatch):
    base = work_dir(spark, "once")
    table, totals, plans = f"{base}/readings", f"{base}/totals", []
    # made-up readings; one lacks its date and so has no bimester to count for
    rows = [reading(1, "2020-03-01", 5000, "2020-04-01"), (2, 1, 7, "Roma", "Centro", None, "mixed", 3000, dt.datetime(2020, 4, 1))]
    write_batch(RS.batch_updates(spark.createDataFrame(rows, RAW["readings"])), table, 0)

    def explained(rows, path, batch):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write_batch(rows, path, batch)

    monkeypatch.setattr(RS, "write_batch", explained)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        RS.refresh_totals(spark, table, totals, 0)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # all versions to find the keys, the batch's ids, and the newest versions to sum up
    assert plans[0].count("FileScan parquet") == 3
    assert [(r["year"], r["bimester"], r["total_m3"]) for r in RS.read_totals(spark, totals).collect()] == [(2020, 2, 5.0)]


def test_only_rejected_rows_are_compared_with_each_other(spark, monkeypatch):
    path, plans = f"{work_dir(spark, 'rejects')}/quarantine", []
    # made-up readings: a negative volume that came twice, a missing use type, and two good rows
    rows = [reading(1, "2020-03-01", -5, "2020-04-01")] * 2 + [
        reading(1, "2020-03-01", 5, "2020-05-01"), reading(2, "2020-03-01", 5, "2020-04-01", None), reading(3, "2020-03-01", None, "2020-04-01"),
    ]

    def explained(rows, path, batch):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        write_batch(rows, path, batch)

    monkeypatch.setattr(RS, "write_batch", explained)
    RS.write_rejects(spark.createDataFrame(rows, RAW["readings"]), path, 0)
    assert sorted((r["reading_id"], r["reason"]) for r in spark.read.parquet(path).collect()) == [(1, "negative_volume"), (2, "unknown_use_type")]
    assert "Filter" not in plans[0].partition("Aggregate")[0] and "Filter" in plans[0]

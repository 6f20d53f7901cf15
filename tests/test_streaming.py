"""Streaming jobs on a small feed built by the test: results equal the batch
computation, and a restart after part of the feed neither repeats nor loses rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from jobpulse import schemas
from jobpulse.operators import breakdowns, latest, quality
from jobpulse.operators.classify import classify
from jobpulse.plans import streams
from jobpulse.plans.sql import load
from jobpulse.sources import warehouse
from jobpulse.sources.tables import inputs
from jobpulse.streaming import batches, counts, current, ingest, source, weekly
from tests.helpers import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def feed_rows(spark, odd):
    """Three months of the odd data (repeated rows, NULLs, late rows included)."""
    v = inputs(spark, odd).vacancies
    return v.where((F.col("loaded_at") >= F.lit(dt.datetime(2024, 3, 1))) & (F.col("loaded_at") < F.lit(dt.datetime(2024, 6, 1))))


def _write_feed(spark, rows, folder, first, last):
    """Write one file per ten days of loaded_at, oldest first, for days [first, last)."""
    day = first
    i = 0
    while day < last:
        nxt = min(day + dt.timedelta(days=10), last)
        part = rows.where((F.col("loaded_at") >= F.lit(dt.datetime.combine(day, dt.time()))) & (F.col("loaded_at") < F.lit(dt.datetime.combine(nxt, dt.time()))))
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{day.isoformat()}-{i:03d}")
        day, i = nxt, i + 1


def _run_in_two_parts(spark, rows, scratch, start):
    feed_dir, table, ckpt = f"{scratch}/feed", f"{scratch}/table", f"{scratch}/ckpt"
    _write_feed(spark, rows, feed_dir, dt.date(2024, 3, 1), dt.date(2024, 4, 15))
    source.run_until_done(start(source.vacancy_stream(spark, feed_dir, files_per_batch=2), table, ckpt))
    _write_feed(spark, rows, feed_dir, dt.date(2024, 4, 15), dt.date(2024, 6, 1))
    source.run_until_done(start(source.vacancy_stream(spark, feed_dir, files_per_batch=2), table, ckpt))
    return table


def test_weekly_stream_restart(spark, odd, scratch, feed_rows):
    p = inputs(spark, odd).profession
    table = _run_in_two_parts(spark, feed_rows, scratch, lambda s, t, c: weekly.start_weekly_metrics(s, p, t, c))
    got = weekly.weekly_table(spark, table)
    want = breakdowns.metrics(classify(weekly.counted_rows(feed_rows), p))
    # weeks still open at the end of the feed are not emitted yet
    want = want.where(F.date_add("dt", 3) <= F.lit(dt.date(2024, 5, 31)))
    assert_same_rows(spark_rows(got.select(*want.columns)), spark_rows(want))


def test_ingest_stream_restart(spark, scratch, feed_rows):
    table = _run_in_two_parts(spark, feed_rows, scratch, ingest.start_ingest)
    good = ingest.clean_table(spark, table).select(*feed_rows.columns)
    assert_same_rows(spark_rows(good), spark_rows(quality.good_rows(feed_rows).distinct()))
    bad = ingest.quarantine_table(spark, table)
    assert_same_rows(spark_rows(bad), spark_rows(quality.bad_rows(feed_rows)))


def _vacancies(spark, rows):
    """Vacancy rows made up for the test, from (vacancy_id, dt, loaded_at)."""
    blank = {f.name: None for f in schemas.VACANCIES}
    made = [blank | {"vacancy_id": i, "dt": day, "loaded_at": at, "skills": ["sql", None]} for i, day, at in rows]
    return spark.createDataFrame([tuple(r.values()) for r in made], schemas.VACANCIES)


def test_ingest_keeps_rows_out_of_order_and_drops_late_copies(spark, scratch):
    day, noon = dt.date(2024, 3, 4), dt.datetime(2024, 3, 4, 12)
    loads = [
        [(1, day, noon + dt.timedelta(days=9)), (1, day, noon + dt.timedelta(days=9))],
        [(2, day, noon)],  # written nine days before what has been seen
        [(1, day, noon + dt.timedelta(days=9)), (2, day, noon), (3, day, noon)],
    ]
    for i, rows in enumerate(loads):
        _vacancies(spark, rows).write.parquet(f"{scratch}/feed/{i}")
        feed = source.vacancy_stream(spark, f"{scratch}/feed")
        source.run_until_done(ingest.start_ingest(feed, f"{scratch}/table", f"{scratch}/ckpt"))
    assert sorted(r.vacancy_id for r in ingest.clean_table(spark, f"{scratch}/table").collect()) == [1, 2, 3]


def test_replayed_week_is_reported_once(spark, odd, scratch, feed_rows):
    p = inputs(spark, odd).profession
    first, second = feed_rows.where("loaded_at < '2024-04-15'"), feed_rows.where("loaded_at >= '2024-04-15'")
    for batch_id, rows in ((0, first), (1, second), (1, second)):
        weekly.add_batch(rows, batch_id, p, scratch)
    got = weekly.weekly_table(spark, scratch)
    assert got.count() == got.dropDuplicates(["city_id", "profession_id", "dt"]).count() > 0


def test_current_stream_restart(spark, scratch, feed_rows):
    table = _run_in_two_parts(spark, feed_rows, scratch, lambda s, t, c: current.start_current(s, t, c, compact_every=2))
    assert warehouse.committed_versions(spark, f"{table}/base")
    got = current.current_table(spark, table)
    want = latest.current_vacancies(feed_rows)
    assert_same_rows([(r.vacancy_id, r.loaded_at) for r in got.collect()], [(r.vacancy_id, r.loaded_at) for r in want.collect()])


def test_skill_count_stream_restart(spark, odd, scratch, feed_rows):
    p = inputs(spark, odd).profession
    table = _run_in_two_parts(spark, feed_rows, scratch, lambda s, t, c: counts.start_skill_counts(s, p, t, c, compact_every=2))
    got = counts.read_counts(spark, table)
    want = counts.skill_mentions(feed_rows, p)
    assert_same_rows(spark_rows(got), spark_rows(want.select("profession_id", "dt", "name", "mentions")))


def test_skill_count_batch_replay_is_idempotent(spark, odd, scratch):
    """Writing the same micro-batch twice (a replay after a restart) counts it once."""
    p = inputs(spark, odd).profession
    rows = inputs(spark, odd).vacancies.where("dt < date'2024-02-01'")
    for compact_every in (1, 1, 2):
        batches.add_batch(counts.skill_mentions(rows, p), 0, scratch, counts.summed, compact_every)
    assert_same_rows(spark_rows(counts.read_counts(spark, scratch)), spark_rows(counts.skill_mentions(rows, p)))


@pytest.mark.parametrize("start", [ingest.start_ingest, current.start_current])
def test_a_backlog_of_small_files_is_read_at_once(spark, scratch, feed_rows, start):
    feed_rows.repartition(6).write.parquet(f"{scratch}/vacancies.parquet")
    query = start(streams.feed(spark, scratch), f"{scratch}/table", f"{scratch}/ckpt")
    source.run_until_done(query)
    assert [name for name in os.listdir(f"{scratch}/ckpt/commits") if name.isdigit()] == ["0"]


def test_skill_counts_of_many_small_files_take_one_batch(spark, odd, scratch, feed_rows):
    """A micro-batch per file would make the time grow with the number of files."""
    p = inputs(spark, odd).profession
    feed_rows.repartition(6).write.parquet(f"{scratch}/vacancies.parquet")
    query = counts.start_skill_counts(streams.feed(spark, scratch), p, f"{scratch}/table", f"{scratch}/ckpt")
    source.run_until_done(query)
    assert [name for name in os.listdir(f"{scratch}/ckpt/commits") if name.isdigit()] == ["0"]
    assert_same_rows(spark_rows(counts.read_counts(spark, f"{scratch}/table")), spark_rows(counts.skill_mentions(feed_rows, p)))


def test_weekly_metrics_of_a_table_whose_files_are_out_of_order(spark, odd, scratch, feed_rows, monkeypatch):
    """The newest rows are in the first file, and the table is larger than a micro-batch."""
    monkeypatch.setattr(streams.feed, "__defaults__", (1,))
    for rows in ("loaded_at >= '2024-04-15'", "loaded_at < '2024-04-15'"):
        feed_rows.where(rows).coalesce(1).write.mode("append").parquet(f"{scratch}/vacancies.parquet")
    p = inputs(spark, odd).profession
    p.write.parquet(f"{scratch}/profession.parquet")
    got = streams.stream_weekly_metrics(spark, scratch)
    want = breakdowns.metrics(classify(weekly.counted_rows(feed_rows), p)).where(F.date_add("dt", 3) <= F.lit(dt.date(2024, 5, 31)))
    assert_same_rows(spark_rows(got.select(*want.columns)), spark_rows(want))


def test_a_single_batch_is_read_as_written(spark, scratch):
    """Only rows of several batches have to be combined."""
    combined = []

    def combine(rows):
        combined.append(rows)
        return latest.current_vacancies(rows)

    day = dt.date(2024, 3, 4)
    for batch_id, times in ((0, 0), (1, 1)):
        rows = _vacancies(spark, [(1, day, dt.datetime(2024, 3, 4 + batch_id))])
        batches.add_batch(rows, batch_id, scratch, combine)
        got = batches.read_table(spark, scratch, schemas.VACANCIES, combine).collect()
        assert [r.loaded_at.day for r in got] == [4 + batch_id]
        assert len(combined) == times

"""Feed jobs: validated ingest and the batch-merged current-vacancy table."""

import datetime as dt
import os

from jobpulse import schemas
from jobpulse.operators import latest, quality
from jobpulse.plans import feed
from jobpulse.plans.sql import load
from jobpulse.sources.tables import inputs
from tests.helpers import assert_same_rows, duckdb_rows, spark_rows


def test_ingest_splits_all_rows(spark, odd, scratch):
    counts = {r.status: r.rows for r in feed.ingest_job(spark, f"{odd}/vacancies.parquet", scratch).collect()}
    v = inputs(spark, odd).vacancies
    assert counts["good"] + counts["quarantine"] == v.count()
    assert_same_rows(spark_rows(feed.good_table(spark, scratch)), spark_rows(quality.good_rows(v)))
    assert_same_rows(spark_rows(feed.quarantine_table(spark, scratch)), spark_rows(quality.bad_rows(v)))
    # ingesting the same files again replaces, never doubles
    feed.ingest_job(spark, f"{odd}/vacancies.parquet", scratch)
    assert feed.good_table(spark, scratch).count() == counts["good"]


def test_merge_batches_restart_equals_one_shot(spark, odd, scratch):
    v = inputs(spark, odd).vacancies.where("loaded_at < timestamp'2024-04-01 00:00:00'")
    want = spark_rows(latest.current_with_history(v))
    partial = feed.merge_batches_job(spark, v, scratch, days_per_job=10, max_jobs=2)
    assert partial.count() < len(want)
    final = feed.merge_batches_job(spark, v, scratch, days_per_job=10)
    assert_same_rows(spark_rows(final), want)
    log = spark.read.parquet(f"{scratch}/_merged_days")
    assert log.count() == log.select("day").distinct().count()


def test_feed_against_reference_sql(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in ("ingest_vacancies", "merge_vacancy_batches"):
        got = getattr(feed, name)(spark, root)
        want, cols = duckdb_rows(load(name), root)
        assert got.columns == cols
        assert_same_rows(spark_rows(got), want)


def _rows(spark, *rows):
    """Vacancies of one publication day, given as (vacancy_id, loaded_at)."""
    full = [
        (i, 1, "повар", None, None, None, None, None, None, dt.date(2024, 5, 1), None, dt.datetime.fromisoformat(at))
        for i, at in rows
    ]
    return spark.createDataFrame(full, schemas.VACANCIES)


def test_a_second_file_of_a_day_adds_to_it(spark, scratch):
    first = _rows(spark, (1, "2024-05-02T09:00"), (2, "2024-05-02T09:00"), (3, "2024-05-02T09:00"))
    first.write.parquet(f"{scratch}/a")
    _rows(spark, (99, "2024-05-03T09:00")).write.parquet(f"{scratch}/b")
    for file in ("a", "b", "a", "b"):
        feed.ingest_job(spark, f"{scratch}/{file}", f"{scratch}/out")
    assert sorted(r.vacancy_id for r in feed.good_table(spark, f"{scratch}/out").collect()) == [1, 2, 3, 99]


def test_later_rows_of_a_merged_day_are_merged_once(spark, scratch):
    morning = [(1, "2024-05-02T09:00"), (2, "2024-05-02T09:00")]
    evening = [(1, "2024-05-02T18:00"), (3, "2024-05-02T18:00")]
    feed.merge_batches_job(spark, _rows(spark, *morning), scratch)
    for _ in range(2):
        got = feed.merge_batches_job(spark, _rows(spark, *morning, *evening), scratch)
        assert {r.vacancy_id: r.versions for r in got.collect()} == {1: 2, 2: 1, 3: 1}


def test_late_rows_of_a_merged_day_are_merged_once(spark, scratch):
    """They may be older than all that was merged, also in a month that is over."""
    known = [(1, "2024-05-02T09:00"), (2, "2024-05-02T09:00"), (2, "2024-06-03T09:00"), (None, "2024-05-04T09:00")]
    late = [(1, "2024-05-02T08:00"), (3, "2024-05-02T09:00"), (2, "2024-05-01T09:00")]
    assert feed.merge_batches_job(spark, _rows(spark, *known), scratch).count() == 2
    everything = _rows(spark, *known, *late)
    for _ in range(2):
        got = feed.merge_batches_job(spark, everything, scratch)
        assert_same_rows(spark_rows(got), spark_rows(latest.current_with_history(everything)))


def test_merging_writes_only_new_days_and_their_months(spark, scratch):
    def written(unit):
        return {p: os.path.getmtime(f"{scratch}/{unit}/{p}") for p in os.listdir(f"{scratch}/{unit}") if "=" in p}

    feed.merge_batches_job(spark, _rows(spark, (1, "2024-04-02T09:00"), (1, "2024-05-02T09:00"), (1, "2024-06-02T09:00")), scratch)
    days, months = written("days"), written("months")
    assert sorted(months) == ["month=2024-04-01", "month=2024-05-01"]
    feed.merge_batches_job(
        spark,
        _rows(spark, (1, "2024-04-02T09:00"), (1, "2024-05-02T09:00"), (2, "2024-05-03T09:00"), (1, "2024-06-02T09:00")),
        scratch,
    )
    assert {p for p, at in written("days").items() if days.get(p) != at} == {"day=2024-05-03"}
    assert {p for p, at in written("months").items() if months.get(p) != at} == {"month=2024-05-01"}


def test_merging_an_empty_feed_gives_an_empty_table(spark, scratch):
    got = feed.merge_batches_job(spark, _rows(spark).limit(0), scratch)
    assert (got.count(), got.columns) == (0, feed.CURRENT.fieldNames())


def test_a_publication_day_gets_few_files(spark, scratch):
    rows = _rows(spark, *[(i, "2024-05-02T09:00") for i in range(200)]).repartition(20)
    rows.write.parquet(f"{scratch}/raw")
    feed.ingest_job(spark, f"{scratch}/raw", f"{scratch}/out", load_id="one")
    day = f"{scratch}/out/vacancies/load=one/status=good/dt=2024-05-01"
    assert len([name for name in os.listdir(day) if name.endswith(".parquet")]) == 1

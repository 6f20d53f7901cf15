"""Splitting rows by repeated keys, and row digests, on rows made up for the tests."""

import datetime as dt

from jobpulse import schemas
from jobpulse.operators import quality, repeats


def test_rows_of_repeated_keys_are_never_taken_for_single_ones(spark):
    rows = spark.sql("SELECT id % 900 AS vacancy_id, id AS n FROM range(1000) UNION ALL SELECT NULL, 1000")
    alone, several = repeats.apart(rows, repeats.repeated(rows, "vacancy_id"))
    single, others = [r.n for r in alone.collect()], [r.n for r in several.collect()]
    assert sorted(single + others) == list(range(1001))
    assert {*range(100), *range(900, 1000)} <= set(others)
    assert len(single) > 700  # few share a place with a repeated key


def test_copies_are_told_from_rows_that_differ_in_a_null_element(spark):
    day = dt.date(2024, 5, 1)
    blank = {f.name: None for f in schemas.VACANCIES} | {"vacancy_id": 1, "dt": day, "loaded_at": dt.datetime(2024, 5, 2)}
    made = [{"skills": ["sql"]}, {"skills": ["sql", None]}, {"skills": []}, {}, {"salary_from": 0.0}, {"salary_from": -0.0}]
    rows = spark.createDataFrame([tuple((blank | r).values()) for r in made], schemas.VACANCIES)
    assert quality.duplicates_report(rows).collect() == [(day, 6, 0, 1, 1, 5)]
    digests = rows.select(quality.row_digest([schemas.VACANCIES["skills"], schemas.VACANCIES["salary_from"]]).alias("d"))
    assert digests.distinct().count() == 5

"""JDBC option building (no database is started in the tests)."""

from jobpulse import schemas
from jobpulse.sources import jdbc


def test_custom_schema_declares_scalar_columns():
    text = jdbc.custom_schema(schemas.VACANCIES)
    assert text.startswith("vacancy_id BIGINT, city_id INT, profession STRING")
    assert "skills" not in text
    assert "loaded_at TIMESTAMP_NTZ" in text


def test_bounds_query():
    assert jdbc.bounds_query("vacancies", "vacancy_id") == (
        "(SELECT MIN(vacancy_id) AS lo, MAX(vacancy_id) AS hi FROM vacancies) bounds"
    )


def test_nullable_schema():
    assert all(f.nullable for f in jdbc.nullable(schemas.METRICS).fields)

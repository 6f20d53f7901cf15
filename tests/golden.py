"""A hand-built fixture: four professions and fourteen vacancies (made up for the
tests) that exercise every matching, NULL, currency and window rule, with the
report rows worked out by hand for the run date 2024-01-15."""

import datetime as dt

from jobpulse import schemas

D = dt.date
AS_OF = D(2024, 1, 15)

PROFESSIONS = [
    (1, "аналитик данных", "data analyst"),
    (2, "инженер данных", "data engineer"),
    (3, "тестировщик", None),
    (4, "Девопс", "DevOps"),  # capitals in an alias never match
]


def _row(vid, city, title, cur, lo, hi, exp, sched, skills, d, dt_t):
    return (vid, city, title, cur, lo, hi, exp, sched, skills, d, dt_t, dt.datetime(2024, 1, 16, 3, 0, 0))


VACANCIES = [
    _row(1, 1, "Data-Analyst", "RUR", 100000.0, 150000.0, "noExperience", "fullDay", ["SQL", "Python"], D(2024, 1, 8), D(2024, 1, 15)),
    _row(2, 1, "Старший Аналитик данных", "RUR", 200000.0, 250001.0, "between3And6", "remote", ["SQL", "SQL"], D(2024, 1, 14), D(2024, 1, 15)),
    _row(3, 1, "Data Analyst", "USD", 2000.0, 3000.0, "noExperience", "remote", ["sql"], D(2024, 1, 10), D(2024, 1, 15)),
    _row(4, 1, "data analyst", "RUR", 90000.0, None, "between1And3", "shift", [], D(2024, 1, 11), None),
    _row(5, 1, "Data Analyst / Data Engineer", "RUR", 300000.0, 400000.0, "moreThan6", "flexible", ["Spark", None], D(2024, 1, 12), D(2024, 1, 15)),
    _row(6, 2, "Data Analyst", "EUR", 1000.0, 2000.0, "noExperience", "fullDay", ["Excel"], D(2024, 1, 9), D(2024, 1, 15)),
    _row(7, None, "Data Analyst", "RUR", 50000.0, 70000.0, "noExperience", "fullDay", ["SQL"], D(2024, 1, 9), D(2024, 1, 15)),
    _row(8, 1, "Data Analyst", "RUR", 80000.0, 100000.0, "noExperience", "fullDay", ["SQL"], D(2024, 1, 7), D(2024, 1, 8)),
    _row(9, 1, "Data Analyst", "RUR", 110000.0, 130000.0, "between1And3", "fullDay", ["Python"], D(2024, 1, 15), D(2024, 1, 22)),
    _row(None, 1, "Инженер данных (Data Engineer)", "RUR", 100000.0, 200000.0, "other", "flyInFlyOut", None, D(2024, 1, 13), D(2024, 1, 15)),
    _row(11, 1, "Тестировщик", "RUR", None, None, "noExperience", None, ["Jira"], D(2024, 1, 10), D(2024, 1, 15)),
    _row(11, 1, "Тестировщик", "RUR", None, None, "noExperience", None, ["Jira"], D(2024, 1, 10), D(2024, 1, 15)),
    _row(13, 1, "DevOps", "RUR", 150000.0, 250000.0, "between3And6", "remote", ["Docker"], D(2024, 1, 10), D(2024, 1, 15)),
    _row(14, 1, None, "RUR", 10000.0, 20000.0, "noExperience", "shift", ["Word"], D(2024, 1, 10), D(2024, 1, 15)),
]

N = None
WEEKLY_METRICS = [
    (1, 1, AS_OF, 5, 2, 1, 1, 1, 175625.13, 125000.0, N, 225000.5, 350000.0, 1, 2, 1, 1, N),
    (1, 2, AS_OF, 1, N, N, N, 1, 250000.0, N, N, N, 350000.0, 1, N, N, N, 1),
    (1, 3, AS_OF, 2, 2, N, N, N, N, N, N, N, N, N, N, N, N, N),
]

WEEKLY_SKILLS = [
    (1, 1, AS_OF, "SQL", 3),
    (1, 1, AS_OF, "Python", 1),
    (1, 1, AS_OF, "Spark", 1),
    (1, 1, AS_OF, "sql", 1),
    (1, 1, AS_OF, None, 1),
    (2, 1, AS_OF, "Excel", 1),
    (N, 1, AS_OF, "SQL", 1),
    (1, 2, AS_OF, "Spark", 1),
    (1, 2, AS_OF, None, 1),
    (1, 3, AS_OF, "Jira", 2),
]

HISTORY_METRICS = [
    (1, 1, D(2024, 1, 8), 1, 1, N, N, N, 90000.0, 90000.0, N, N, N, N, N, 1, N, N),
    (1, 1, D(2024, 1, 15), 4, 2, N, 1, 1, 175625.13, 125000.0, N, 225000.5, 350000.0, 1, 2, 1, N, N),
    (1, 1, D(2024, 1, 22), 1, N, 1, N, N, 120000.0, N, 120000.0, N, N, N, N, 1, N, N),
    (1, 2, D(2024, 1, 15), 1, N, N, N, 1, 250000.0, N, N, N, 350000.0, 1, N, N, N, 1),
    (1, 3, D(2024, 1, 15), 2, 2, N, N, N, N, N, N, N, N, N, N, N, N, N),
]

HISTORY_SKILLS = WEEKLY_SKILLS + [
    (1, 1, D(2024, 1, 8), "SQL", 1),
    (1, 1, D(2024, 1, 22), "Python", 1),
]


def frames(spark):
    v = spark.createDataFrame(VACANCIES, schemas.VACANCIES)
    p = spark.createDataFrame(PROFESSIONS, schemas.PROFESSION)
    return v, p

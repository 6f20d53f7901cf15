"""Declared schemas of the input tables and the two report tables.

Inputs are always read with these schemas, never inferred, so that a changed
column type fails the read instead of silently changing results.
"""

from pyspark.sql import types as T

VACANCIES = T.StructType(
    [
        T.StructField("vacancy_id", T.LongType()),
        T.StructField("city_id", T.IntegerType()),
        T.StructField("profession", T.StringType()),
        T.StructField("salary_currency", T.StringType()),
        T.StructField("salary_from", T.DoubleType()),
        T.StructField("salary_to", T.DoubleType()),
        T.StructField("experience", T.StringType()),
        T.StructField("schedule", T.StringType()),
        T.StructField("skills", T.ArrayType(T.StringType())),
        T.StructField("dt", T.DateType()),
        T.StructField("dt_t", T.DateType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

PROFESSION = T.StructType(
    [
        T.StructField("profession_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("en_name", T.StringType()),
    ]
)

AREAS = T.StructType(
    [
        T.StructField("city_id", T.IntegerType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("region_id", T.IntegerType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

CURRENCY_RATES = T.StructType(
    [
        T.StructField("rate_date", T.DateType()),
        T.StructField("currency", T.StringType()),
        T.StructField("nominal", T.IntegerType()),
        T.StructField("rate", T.DoubleType()),
    ]
)

EMPLOYERS = T.StructType([T.StructField("employer_id", T.LongType()), T.StructField("employer_name", T.StringType())])

VACANCY_EMPLOYERS = T.StructType([T.StructField("vacancy_id", T.LongType()), T.StructField("employer_id", T.LongType())])

TABLES = {
    "vacancies": VACANCIES,
    "profession": PROFESSION,
    "areas": AREAS,
    "currency_rates": CURRENCY_RATES,
    "employers": EMPLOYERS,
    "vacancy_employers": VACANCY_EMPLOYERS,
}

VACANCY_COLUMNS = [f.name for f in VACANCIES.fields]

# Experience levels of a vacancy and the report columns they fill, in report order.
EXPERIENCE_LEVELS = [
    ("noExperience", "no_experience"),
    ("between1And3", "between_1_and_3"),
    ("between3And6", "between_3_and_6"),
    ("moreThan6", "more_than_6"),
]

# Work schedules and the report columns they fill, in report order.
SCHEDULES = [
    ("flexible", "flexible_schedule_cnt"),
    ("remote", "remote_schedule_cnt"),
    ("fullDay", "full_day_schedule_cnt"),
    ("shift", "shift_schedule_cnt"),
    ("flyInFlyOut", "fly_in_fly_out_schedule_cnt"),
]

# Column order of the metrics report table.
METRICS_COLUMNS = (
    ["city_id", "profession_id", "dt", "cnt"]
    + [f"{name}_cnt" for _, name in EXPERIENCE_LEVELS]
    + ["avg_salary"]
    + [f"{name}_avg_salary" for _, name in EXPERIENCE_LEVELS]
    + [col for _, col in SCHEDULES]
)

METRICS = T.StructType(
    [
        T.StructField("city_id", T.IntegerType()),
        T.StructField("profession_id", T.IntegerType()),
        T.StructField("dt", T.DateType()),
        T.StructField("cnt", T.LongType()),
    ]
    + [T.StructField(f"{name}_cnt", T.LongType()) for _, name in EXPERIENCE_LEVELS]
    + [T.StructField("avg_salary", T.DoubleType())]
    + [T.StructField(f"{name}_avg_salary", T.DoubleType()) for _, name in EXPERIENCE_LEVELS]
    + [T.StructField(col, T.LongType()) for _, col in SCHEDULES]
)

SKILLS = T.StructType(
    [
        T.StructField("city_id", T.IntegerType()),
        T.StructField("profession_id", T.IntegerType()),
        T.StructField("dt", T.DateType()),
        T.StructField("name", T.StringType()),
        T.StructField("cnt", T.LongType()),
    ]
)

# The currency whose salaries need no conversion.
HOME_CURRENCY = "RUR"

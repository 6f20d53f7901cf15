"""Per (city, profession, period) breakdowns of classified vacancy rows.

All breakdowns of the metrics report come from one aggregation with conditional
aggregates instead of one pivot per breakdown joined back together: one shuffle
on the group key, with partial aggregation before it. The join semantics of the
separate pivots are kept as a filter: a group survives only with a non-NULL city
and at least one home-currency row.

Empty cells are NULL, not 0: a count of zero rows with a value is reported as
NULL, and averages over no values are NULL.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.functions.salary import is_home_currency, midpoint, round2
from jobpulse.schemas import EXPERIENCE_LEVELS, METRICS_COLUMNS, SCHEDULES

KEYS = ["city_id", "profession_id", "period"]


def _count_or_null(condition: Column) -> Column:
    n = F.count(F.when(condition, F.lit(1)))
    return F.when(n > 0, n)


def total_aggs() -> list:
    return [
        F.count("vacancy_id").alias("cnt"),
        round2(F.avg(midpoint())).alias("avg_salary"),
    ]


def experience_count_aggs() -> list:
    return [
        _count_or_null(F.col("experience") == F.lit(level)).alias(f"{name}_cnt")
        for level, name in EXPERIENCE_LEVELS
    ]


def experience_salary_aggs() -> list:
    home = is_home_currency()
    return [
        round2(F.avg(F.when(home & (F.col("experience") == F.lit(level)), midpoint()))).alias(
            f"{name}_avg_salary"
        )
        for level, name in EXPERIENCE_LEVELS
    ]


def schedule_count_aggs() -> list:
    return [
        _count_or_null(F.col("schedule") == F.lit(value)).alias(column) for value, column in SCHEDULES
    ]


def _finish(grouped: DataFrame, columns: list) -> DataFrame:
    return grouped.select(
        *[F.col("period").alias("dt") if c == "dt" else F.col(c) for c in columns]
    )


def metrics(classified: DataFrame, **extra: Column) -> DataFrame:
    """The 18-column metrics report of classified rows that carry a `period`.

    One row per (city_id, profession_id, dt = period), kept when the city is not
    NULL and the group holds at least one home-currency row. `extra` names further
    aggregates of the group, returned after the report's own columns.
    """
    aggs = (
        total_aggs()
        + experience_count_aggs()
        + experience_salary_aggs()
        + schedule_count_aggs()
        + [F.max(is_home_currency()).alias("_has_home")]
        + [column.alias(name) for name, column in extra.items()]
    )
    grouped = (
        classified.where(F.col("city_id").isNotNull())
        .groupBy(*KEYS)
        .agg(*aggs)
        .where(F.col("_has_home"))
    )
    return _finish(grouped, [*METRICS_COLUMNS, *extra])


def vacancy_totals(classified: DataFrame) -> DataFrame:
    """cnt of vacancy ids and mean salary over all currencies, NULL city its own group."""
    grouped = classified.groupBy(*KEYS).agg(*total_aggs())
    return _finish(grouped, ["city_id", "profession_id", "dt", "cnt", "avg_salary"])


def experience_counts(classified: DataFrame) -> DataFrame:
    """Row counts per experience level, pivoted; NULL city its own group."""
    grouped = classified.groupBy(*KEYS).agg(*experience_count_aggs())
    return _finish(
        grouped, ["city_id", "profession_id", "dt"] + [f"{n}_cnt" for _, n in EXPERIENCE_LEVELS]
    )


def experience_salaries(classified: DataFrame) -> DataFrame:
    """Mean home-currency salary per experience level over home-currency rows."""
    grouped = classified.where(is_home_currency()).groupBy(*KEYS).agg(*experience_salary_aggs())
    return _finish(
        grouped,
        ["city_id", "profession_id", "dt"] + [f"{n}_avg_salary" for _, n in EXPERIENCE_LEVELS],
    )


def schedule_counts(classified: DataFrame) -> DataFrame:
    """Row counts per work schedule, pivoted; NULL city its own group."""
    grouped = classified.groupBy(*KEYS).agg(*schedule_count_aggs())
    return _finish(grouped, ["city_id", "profession_id", "dt"] + [c for _, c in SCHEDULES])

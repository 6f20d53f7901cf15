"""Salary distributions per profession: exact and approximate quantiles, outliers, bands."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.functions.salary import is_home_currency, midpoint

QUANTILES = (("p10", "0.1"), ("p50", "0.5"), ("p90", "0.9"))

# Relative accuracy of the approximate quantiles: rank error at most 1 / ACCURACY of n.
APPROX_ACCURACY = 10_000


def home_salaries(classified: DataFrame) -> DataFrame:
    """(profession_id, vacancy_id, salary) of matched home-currency rows with both bounds."""
    return classified.where(
        is_home_currency() & F.col("salary_from").isNotNull() & F.col("salary_to").isNotNull()
    ).select("profession_id", "vacancy_id", midpoint().alias("salary"))


def exact_quantiles(values: DataFrame, key: str = "profession_id") -> DataFrame:
    """n and the nearest-rank p10, p50, p90 of `salary` per key.

    percentile_disc is the smallest value whose cumulative share reaches q, i.e.
    nearest rank. Its aggregation buffer is a map from distinct value to count, built
    partially before the shuffle, so memory grows with distinct salaries per group,
    not with rows.
    """
    return values.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        *[
            F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY salary)").alias(name)
            for name, q in QUANTILES
        ],
    )


def approx_quantiles(values: DataFrame, key: str = "profession_id") -> DataFrame:
    """n (exact) and p10, p50, p90 of `salary` per key from a mergeable quantile sketch."""
    qs = F.percentile_approx("salary", [float(q) for _, q in QUANTILES], APPROX_ACCURACY)
    return (
        values.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
        .select(key, "n", *[F.col("_q")[i].alias(name) for i, (name, _) in enumerate(QUANTILES)])
    )


def exact_medians(values: DataFrame, *keys: str, width: float = 1000.0) -> DataFrame:
    """rows, mean and nearest-rank median of the non-null `salary` per group.

    For salaries with too many distinct values to hold a group's in memory, such as
    converted ones. They are counted by value, and the counts of ranges of `width` tell
    which range holds a group's median, so only that range is put in order. The keys
    must not be null.
    """
    counted = (
        values.where(F.col("salary").isNotNull())
        .groupBy(*keys, F.floor(F.col("salary") / width).alias("range"), "salary")
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()  # read twice below
    )
    group = Window.partitionBy(*keys)
    upwards = group.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = (
        counted.groupBy(*keys, "range")
        .agg(F.sum("n").alias("n"), F.sum(F.col("salary") * F.col("n")).alias("total"))
        .withColumn("below", F.sum("n").over(upwards) - F.col("n"))
        .withColumn("rows", F.sum("n").over(group))
        .withColumn("mean", F.sum("total").over(group) / F.col("rows"))
        .withColumn("place", F.ceil(F.col("rows") / 2) - F.col("below"))
        .where("place BETWEEN 1 AND n")
        .select(*keys, "range", "rows", "mean", "place")
    )
    in_range = Window.partitionBy(*keys, "range").orderBy("salary")
    reached = F.sum("n").over(in_range.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        counted.join(ranges, [*keys, "range"])
        .withColumn("reached", reached)
        .where("reached >= place")
        .groupBy(*keys, "rows", "mean")
        .agg(F.min("salary").alias("median"))
    )


def outliers(values: DataFrame, factor: float = 10.0) -> DataFrame:
    """Values more than `factor` times above or below their profession's median."""
    medians = values.groupBy("profession_id").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY salary)").alias("median_salary")
    )
    # one row per profession; adaptive execution broadcasts it from its measured size
    joined = values.join(medians, "profession_id")
    return joined.where(
        (F.col("salary") > F.col("median_salary") * factor)
        | (F.col("salary") < F.col("median_salary") / factor)
    ).select(
        "vacancy_id",
        "profession_id",
        "salary",
        "median_salary",
        F.try_divide(F.col("salary"), F.col("median_salary")).alias("ratio"),
    )


def salary_bands(values: DataFrame, width: int = 50_000) -> DataFrame:
    """Row counts per profession and salary band [band_start, band_start + width)."""
    band = (F.floor(F.col("salary") / F.lit(width)) * F.lit(width)).cast("bigint")
    return values.groupBy("profession_id", band.alias("band_start")).agg(F.count(F.lit(1)).alias("rows"))

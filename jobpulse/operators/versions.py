"""Vacancy versions: the states a vacancy went through, each with the period it held.

A vacancy is scraped many times, mostly unchanged. A version is a run of scrapes that
agree in every column but the load time; it holds from its first scrape until the first
scrape of the next version.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobpulse import schemas

#: The columns that make up a vacancy's state.
STATE = [f for f in schemas.VACANCIES.fields if f.name not in ("vacancy_id", "loaded_at")]
STATE_COLUMNS = [f.name for f in STATE]

#: seen_until is the latest scrape that found the version unchanged.
VERSIONS = T.StructType(
    [T.StructField("vacancy_id", T.LongType()), T.StructField("version", T.IntegerType())]
    + STATE
    + [T.StructField(name, T.TimestampNTZType()) for name in ("valid_from", "valid_to", "seen_until")]
)


def scrapes(vacancies: DataFrame) -> DataFrame:
    """One row (vacancy_id, loaded_at, state) per scrape of a vacancy with an id.

    Exact copies count once. Of differing rows loaded at the same moment the greatest
    state is taken, the one that the current-vacancy table takes too.
    """
    return (
        vacancies.where(F.col("vacancy_id").isNotNull() & F.col("loaded_at").isNotNull())
        .groupBy("vacancy_id", "loaded_at")
        .agg(F.max(F.struct(*STATE_COLUMNS)).alias("state"))
    )


def first_versions(rows: DataFrame) -> DataFrame:
    """The open first version of each vacancy that has been scraped only once."""
    since = F.col("loaded_at")
    known = {"version": F.lit(1), "valid_from": since, "valid_to": F.lit(None).cast("timestamp_ntz"), "seen_until": since}
    return rows.select(*[known[name].alias(name) if name in known else F.col(name) for name in VERSIONS.fieldNames()])


def extend(found: DataFrame, open_versions: DataFrame) -> DataFrame:
    """The versions that new scrapes change: those they prolong, close or open.

    `found` comes from scrapes(); open_versions holds, in the form of VERSIONS, the
    version without an end of each vacancy. Scrapes no later than the seen_until of
    their vacancy are known and change nothing, so scrapes must arrive in the order of
    loaded_at. Vacancies without a new scrape give no rows.

    The open version takes part as a scrape of its own, made when it was last seen. All
    windows share one partitioning, so the rows are shuffled and sorted once.
    """
    known = open_versions.select(
        "vacancy_id",
        F.col("seen_until").alias("loaded_at"),
        F.struct(*STATE_COLUMNS).alias("state"),
        F.col("version").alias("first_version"),
        "valid_from",
    )
    rows = known.unionByName(found, allowMissingColumns=True)
    vacancy = Window.partitionBy("vacancy_id")
    in_order = vacancy.orderBy("loaded_at", F.col("first_version").asc_nulls_last())
    known_until = F.max(F.when(F.col("first_version").isNotNull(), F.col("loaded_at"))).over(vacancy)
    rows = (
        rows.withColumn("known_until", known_until)
        .where(F.col("first_version").isNotNull() | F.col("known_until").isNull() | (F.col("loaded_at") > F.col("known_until")))
        .withColumn("before", F.lag("state").over(in_order))
        .withColumn("seen_until", F.max("loaded_at").over(vacancy))
        .where(F.col("known_until").isNull() | (F.col("seen_until") > F.col("known_until")))
        .where(~F.col("state").eqNullSafe(F.col("before")))
    )
    number = F.coalesce(F.first("first_version").over(in_order), F.lit(1)) + F.row_number().over(in_order) - 1
    valid_from = F.coalesce("valid_from", "loaded_at")
    return (
        rows.withColumn("version", number.cast("int"))
        .withColumn("valid_to", F.lead("loaded_at").over(in_order))
        .select("vacancy_id", "version", "state.*", valid_from.alias("valid_from"), "valid_to", "seen_until")
    )

"""Repair of search aliases, with the stored reports of the professions concerned."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse import schemas
from jobpulse.functions.titles import normalize_title
from jobpulse.plans import jobs, reports
from jobpulse.session import run_folder
from jobpulse.sources import warehouse
from jobpulse.sources.tables import inputs

ALIASES = ("name", "en_name")


def repaired_aliases(profession: DataFrame) -> DataFrame:
    """The dictionary with its aliases written like titles, and whether that `changed` any.

    An alias with a capital letter or a hyphen can match no title. A repaired alias is
    never changed again.
    """
    fixed = {alias: normalize_title(F.col(alias)) for alias in ALIASES}
    same = [F.col(alias).eqNullSafe(new) for alias, new in fixed.items()]
    return profession.withColumn("changed", ~(same[0] & same[1])).withColumns(fixed)


def repair_aliases_job(
    spark: SparkSession, vacancies: DataFrame, profession: DataFrame, warehouse_dir: str
) -> DataFrame:
    """Repair the dictionary and the backfilled tables metrics and skills in warehouse_dir.

    Only professions whose aliases change get new rows, so the reports are computed for
    them alone; the rows of all others stay as stored. The repaired dictionary is written
    last, to `profession`: a job that was stopped starts over and leaves one copy of each
    row. Returns the new metrics rows of the changed professions.
    """
    dictionary = repaired_aliases(profession).checkpoint()  # a row per profession
    changed = dictionary.where("changed").drop("changed")
    ids = changed.select("profession_id")
    for name, report, schema in (
        ("metrics", reports.history_metrics_report, schemas.METRICS),
        ("skills", reports.history_top_skills_report, schemas.SKILLS),
    ):
        warehouse.replace_rows(spark, f"{warehouse_dir}/{name}", report(vacancies, changed), ids, schema)
    dictionary.drop("changed").write.mode("overwrite").parquet(f"{warehouse_dir}/profession")
    return warehouse.read_table(spark, f"{warehouse_dir}/metrics", schemas.METRICS).join(
        F.broadcast(ids), "profession_id", "left_semi"
    ).select(*schemas.METRICS_COLUMNS)


def alias_repair(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of the professions whose search aliases could never match a title, after their repair.

    Backfills the report tables with the dictionary as it is, then repairs both."""
    t = inputs(spark, root)
    folder = run_folder(spark, "alias-repair")
    jobs.backfill_load_job(spark, t.vacancies, t.profession, folder)
    return repair_aliases_job(spark, t.vacancies, t.profession, folder)

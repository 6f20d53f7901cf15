"""Streams over the vacancies table of a folder: each runs until all that is there has
been processed, and returns the table that it filled."""

from pyspark.sql import DataFrame, SparkSession

from jobpulse.session import run_folder
from jobpulse.sources.tables import inputs
from jobpulse.streaming import counts, current, ingest, weekly
from jobpulse.streaming.source import run_until_done, vacancy_stream


#: How much of the feed a micro-batch takes.
BYTES_PER_BATCH = 1 << 30
#: More than any feed holds: all that is there comes in one micro-batch.
WHOLE_BACKLOG = (1 << 63) - 1


def feed(spark: SparkSession, root: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """The vacancies table as a stream, whether it is stored as a file or a folder."""
    # the stream reader takes a single file only from a path with a pattern
    return vacancy_stream(spark, f"{root.rstrip('/')}/vacancies.{{parquet}}", bytes_per_batch=bytes_per_batch)


def stream_ingest_vacancies(spark: SparkSession, root: str) -> DataFrame:
    """Distinct validated rows after the whole feed has passed through the ingest."""
    out = run_folder(spark, "stream-ingest")
    run_until_done(ingest.start_ingest(feed(spark, root), f"{out}/table", f"{out}/checkpoint"))
    return ingest.clean_table(spark, f"{out}/table")


def stream_weekly_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Weekly metrics, each week reported once it had closed.

    A week closes with the first row written late enough, but the files of a stored table
    need not come in the order of loaded_at. Taken at once, none comes after its week closed.
    """
    out, profession = run_folder(spark, "stream-weekly"), inputs(spark, root).profession
    rows = feed(spark, root, WHOLE_BACKLOG)
    run_until_done(weekly.start_weekly_metrics(rows, profession, f"{out}/table", f"{out}/checkpoint"))
    return weekly.weekly_table(spark, f"{out}/table")


def stream_skill_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running skill mention counts after the whole feed."""
    out, profession = run_folder(spark, "stream-skills"), inputs(spark, root).profession
    run_until_done(counts.start_skill_counts(feed(spark, root), profession, f"{out}/table", f"{out}/checkpoint"))
    return counts.read_counts(spark, f"{out}/table")


def stream_current_vacancies(spark: SparkSession, root: str) -> DataFrame:
    """The current-vacancy table after the whole feed.

    In one micro-batch, the latest row of each vacancy is looked for only once.
    """
    out = run_folder(spark, "stream-current")
    run_until_done(current.start_current(feed(spark, root, WHOLE_BACKLOG), f"{out}/table", f"{out}/checkpoint"))
    return current.current_table(spark, f"{out}/table")

"""Streaming current-vacancy table: the latest scrape of every vacancy id.

Each micro-batch adds the latest row of the ids that it brings; the table is the latest
row per id over all batches, whatever their order. So a batch writes its own ids, not
the whole table.
"""

from pyspark.sql import DataFrame

from jobpulse import schemas
from jobpulse.operators.latest import current_vacancies
from jobpulse.streaming import batches
from jobpulse.streaming.source import start


def start_current(
    stream: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict = None, compact_every: int = 50
):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batches.add_batch(current_vacancies(batch), batch_id, table_dir, current_vacancies, compact_every)

    return start(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir), trigger)


def current_table(spark, table_dir: str) -> DataFrame:
    """One row per vacancy id: its latest over every batch written so far."""
    return batches.read_table(spark, table_dir, schemas.VACANCIES, current_vacancies)

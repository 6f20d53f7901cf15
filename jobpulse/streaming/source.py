"""The vacancy feed as a stream of Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from jobpulse import schemas


def vacancy_stream(spark: SparkSession, path: str, files_per_batch: int = 1, bytes_per_batch: int = None) -> DataFrame:
    """Stream the vacancy files under `path` with the declared schema.

    Files are picked up oldest first, `files_per_batch` per micro-batch, so a feed
    that writes its files in loaded_at order is read in that order. With bytes_per_batch,
    a micro-batch takes as many files as make up that size instead: micro-batches have a
    fixed cost, so a backlog of many small files is read in few of them.
    """
    limit = ("maxBytesPerTrigger", bytes_per_batch) if bytes_per_batch else ("maxFilesPerTrigger", files_per_batch)
    return (
        spark.readStream.schema(schemas.VACANCIES)
        .option(*limit)
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )


def start(writer, trigger: dict = None) -> StreamingQuery:
    """Start a stream writer; the default trigger processes what is available and stops."""
    trig = trigger if trigger is not None else {"availableNow": True}
    return writer.trigger(**trig).start()


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and raise its error, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))

"""Read the input tables from a folder of Parquet files with declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from jobpulse import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` stored as `<root>/<name>.parquet` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Inputs:
    """The input tables of one data folder, read lazily."""

    spark: SparkSession
    root: str

    @property
    def vacancies(self) -> DataFrame:
        return read_table(self.spark, self.root, "vacancies")

    @property
    def profession(self) -> DataFrame:
        return read_table(self.spark, self.root, "profession")

    @property
    def areas(self) -> DataFrame:
        return read_table(self.spark, self.root, "areas")

    @property
    def currency_rates(self) -> DataFrame:
        return read_table(self.spark, self.root, "currency_rates")

    @property
    def employers(self) -> DataFrame:
        return read_table(self.spark, self.root, "employers")

    @property
    def vacancy_employers(self) -> DataFrame:
        return read_table(self.spark, self.root, "vacancy_employers")


def inputs(spark: SparkSession, root: str) -> Inputs:
    return Inputs(spark, root)

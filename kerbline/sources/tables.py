"""Read registry tables from a data folder. Each is a Parquet file or folder, `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.commits import resolve_output_path
from kerbline.schemas import CATALOGUE_ENTRY, TABLES, table_ddl


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema; fields missing from the files are null."""
    path = resolve_output_path(spark, f"{data_dir}/{name}.parquet")
    return spark.read.schema(table_ddl(TABLES[name])).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read each named table with `read_table`."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a stream, picking up new files as they arrive."""
    reader = spark.readStream.schema(table_ddl(TABLES[name]))
    # Use a glob pattern so that the path can be either a single file or a folder.
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )


def read_catalogue(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Read the catalogue from `catalogue_types`, or from a `folder` with one JSON file per type."""
    if not folder:
        return read_table(spark, data_dir, "catalogue_types")
    schema = table_ddl({"id": "bigint", **CATALOGUE_ENTRY})
    entries_df = spark.read.schema(schema).json(folder, multiLine=True, mode="FAILFAST")
    return entries_df.withColumnRenamed("id", "type_id")

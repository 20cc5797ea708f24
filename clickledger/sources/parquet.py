"""Helpers for streaming Parquet files and repartitioning small inputs across all cores."""

from pyspark.sql import DataFrame, SparkSession

from clickledger.files import Location

# Set to true when inputs have too few row groups to be read in parallel on all cores.
REPARTITION_CONF_KEY = "spark.clickledger.spreadInputs"


def repartition_if_enabled(df: DataFrame, *cols: str) -> DataFrame:
    """Repartition to the default parallelism for expensive work, if enabled in the session."""
    spark = df.sparkSession
    if spark.conf.get(REPARTITION_CONF_KEY, "false").lower() != "true":
        return df
    return df.repartition(spark.sparkContext.defaultParallelism, *cols)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    max_batch_files: int | None = None,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream one Parquet file, or all files under a directory, which is created if missing."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_batch_files:
        reader = reader.option("maxFilesPerTrigger", max_batch_files)
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    location = Location(spark, path)
    if location.is_file():
        # The streaming file source accepts a directory or a glob, but not a plain file path.
        return reader.parquet(f"{path[:-1]}[{path[-1]}]")
    if not location.exists():
        location.make_folder()
    return reader.parquet(path)

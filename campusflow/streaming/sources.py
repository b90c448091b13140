"""File-stream sources over table folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` under ``root`` as they arrive.

    The table may be one file or a ``<name>.parquet`` folder of part files. Each trigger takes all
    new files, so that the number of micro-batches, each with costs of its own such as a look at the
    whole ledger, does not grow with the number of files. ``max_files`` limits the files of a trigger.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory():
        return part_stream(spark, path, schema, max_files)
    return spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet").parquet(root)


def part_stream(spark: SparkSession, folder: str, schema, max_files: int | None = 1) -> DataFrame:
    """Stream every Parquet part file landing in ``folder``, at most ``max_files`` a trigger (None: all new ones)."""
    reader = spark.readStream.schema(schema)
    return (reader if max_files is None else reader.option("maxFilesPerTrigger", str(max_files))).parquet(folder)

"""Writing job results as tables: plain, versioned, and per-piece exports.

Only Spark's own writers are used. Their ``_SUCCESS`` file, written once all
data files are in place, tells a finished table from one whose write was
stopped half-way; readers that resume a job trust finished tables only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _file_system(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder is at ``path``, in any store Spark reads."""
    fs, where = _file_system(spark, path)
    return fs.exists(where)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; none when it is missing."""
    fs, where = _file_system(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(where)) if fs.exists(where) else []


def is_finished(spark: SparkSession, path: str) -> bool:
    """True when a write of a table at ``path`` ran to its end."""
    return path_exists(spark, f"{path}/_SUCCESS")


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table as written."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """Read a Parquet table, or None when nothing was written there yet."""
    if all(name.startswith(("_", ".")) for name in folder_names(spark, path)):
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def versions(spark: SparkSession, path: str, column: str, finished: bool = True) -> list[int]:
    """Version numbers of a versioned table, in order: the finished ones, or all."""
    found = [name for name in folder_names(spark, path) if name.startswith(f"{column}=")]
    return sorted(int(name.split("=")[1]) for name in found
                  if not finished or is_finished(spark, f"{path}/{name}"))


def write_new_version(df: DataFrame, path: str, column: str = "plan_version",
                      partition_by: tuple = ()) -> tuple[int, DataFrame]:
    """Write ``df`` as the next version of a versioned table.

    Versions are partitions of ``column``; earlier versions are never
    touched, and the number of a version that was left unfinished is not used
    again. Returns the new version number and its rows.
    """
    version = max(versions(df.sparkSession, path, column, finished=False), default=0) + 1
    folder = f"{path}/{column}={version}"
    df.write.partitionBy(*partition_by).parquet(folder)
    return version, df.sparkSession.read.schema(df.schema).parquet(folder)

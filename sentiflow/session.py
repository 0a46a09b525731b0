"""Where jobs put what they write: below the cluster's shared checkpoint folder.

Jobs never pick a machine-local temporary folder.  They read
`spark.checkpoint.dir` (or the SparkContext's checkpoint directory) and create
one uniquely named sub-folder per run below it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`, or the context's checkpoint dir."""
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach.")
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:16]}"


def file_system(spark: SparkSession, path: str) -> tuple:
    """The file system of `path` (HDFS, object store or local), and the path as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def qualified_path(spark: SparkSession, path: str) -> str:
    """`path` with its file system and, when relative, the working directory."""
    fs, hpath = file_system(spark, path)
    return fs.makeQualified(hpath).toString()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in `path`; none when it doesn't exist."""
    fs, hpath = file_system(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def create_empty(spark: SparkSession, path: str) -> None:
    """Create an empty file, and the folders above it."""
    fs, hpath = file_system(spark, path)
    fs.create(hpath, False).close()


def create_folder(spark: SparkSession, path: str) -> None:
    fs, hpath = file_system(spark, path)
    fs.mkdirs(hpath)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file from the driver."""
    fs, hpath = file_system(spark, path)
    out = fs.create(hpath, False)
    out.write(bytearray(content))
    out.close()


def rename(spark: SparkSession, path: str, new: str) -> None:
    fs, hpath = file_system(spark, path)
    if not fs.rename(hpath, file_system(spark, new)[1]):
        raise OSError(f"{path} can't be renamed to {new}")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the shared folder and read it back: cuts the lineage and survives lost executors."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Staged tables and plain files in the folder that the whole cluster shares."""

from __future__ import annotations

import re
import uuid
from contextlib import contextmanager

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from cellar.session import new_run_dir


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh Parquet table in the shared folder and read it back.

    This cuts the lineage like a checkpoint: what follows survives the loss of
    any executor without repeating the work before it.
    """
    path = f"{new_run_dir(df.sparkSession, job)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def qualified(spark: SparkSession, path: str) -> str:
    """The path with the scheme and host of the storage where Spark would look for it.

    A path without a scheme belongs to the cluster's default file system, which
    only the session knows; tasks get the full address.
    """
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop_path).toString()


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a :func:`qualified` path, or of a plain local one, and the path within it."""
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        return pafs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
    return pafs.LocalFileSystem(), path


@contextmanager
def committed_file(path: str):
    """A binary stream for ``path`` that appears under its name only when complete.

    A task that is retried or run twice writes under a name of its own first,
    so readers never see a partial file.
    """
    fs, inner = file_system(path)
    fs.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    partial = f"{inner}.{uuid.uuid4().hex}.partial"
    with fs.open_output_stream(partial) as out:
        yield out
    fs.move(partial, inner)

"""Storing an intermediate table once, in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyspark.session import new_run_dir, shared_dir


def stored_once(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored with a reliable checkpoint.

    Use it for a small intermediate table that several branches of a plan
    read: the inputs are scanned a single time, and a lost executor re-reads
    the stored copy instead of re-running the work. The rows are cached while
    the checkpoint writes them, so they are computed only once; the cache is
    released as soon as the stored copy exists.
    """
    shared_dir(df.sparkSession)
    df = df.persist()
    stored = df.checkpoint(eager=True)
    df.unpersist()
    return stored


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read from there.

    Use it for tables of any size: columns that a reader doesn't need aren't read
    again. A lost executor costs a re-read, not a re-run.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

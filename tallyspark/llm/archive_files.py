"""Files that tasks write to the shared folder, listed in a manifest.

A task may run twice, when its executor is lost or slow. Every attempt writes
files of its own under new names; the manifest holds those of the attempts that
counted, and readers open only what it lists.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import new_run_dir


def write_file(folder: str, suffix: str, content: bytes) -> str:
    """Write ``content`` under a new name in ``folder`` (a path or URI); returns its path."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    with store.open_output_stream(f"{path}/{name}") as out:
        out.write(content)
    return f"{folder}/{name}"


def read_file(path: str) -> bytes:
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_stream(name) as file:
        return file.read()


def written_files(rows: DataFrame, name: str, schema: str,
                  write: Callable[[str, Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]) -> DataFrame:
    """Run ``write(folder, batches)`` on each partition; returns the stored manifest.

    ``write`` yields a row for each file that it wrote, as ``schema`` says, with
    its path in column ``path``.
    """
    folder = new_run_dir(rows.sparkSession, name)
    manifest = f"{folder}/manifest"
    rows.mapInPandas(lambda batches: write(f"{folder}/files", batches), schema).write.parquet(manifest)
    return rows.sparkSession.read.schema(schema).parquet(manifest)


def read_files(manifest: DataFrame, schema: str,
               read: Callable[[str], Iterator[pd.DataFrame]]) -> DataFrame:
    """The rows that ``read(path)`` yields for every listed file, a few files a task."""
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                yield from read(path)

    return manifest.select("path").repartition(max(1, manifest.count())).mapInPandas(each, schema)

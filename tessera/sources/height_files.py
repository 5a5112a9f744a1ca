"""Folders of height files, written and read by the tasks that hold them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.height_files import SAMPLE_TYPE
from tessera.operators.terrain import NO_HEIGHT


def write_files(files: DataFrame, folder: str) -> int:
    """Write each row's ``content`` to ``folder`` under its ``file_name`` and return the number of files.

    The folder must be new. A file appears under its name once it is whole, so tasks may be lost and run again, or run twice.
    """
    storage, root = fs.FileSystem.from_uri(folder)
    if storage.get_file_info(fs.FileSelector(root, allow_not_found=True)):
        raise ValueError(f"{folder} holds files already")
    storage.create_dir(root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, content in zip(batch.column("file_name").to_pylist(), batch.column("content").to_pylist()):
                if storage.get_file_info(f"{root}/{name}").type == fs.FileType.NotFound:
                    part = f"{root}/_{name}-{uuid.uuid4().hex}"
                    with storage.open_output_stream(part) as out:
                        out.write(content)
                    storage.move(part, f"{root}/{name}")
            yield batch.select(["file_name"])

    return files.select("file_name", "content").mapInArrow(write, "file_name STRING").count()


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, n_points, content) of every height file in ``folder``; ``n_points`` counts the heights that are known."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = [np.count_nonzero(np.frombuffer(content.as_buffer(), SAMPLE_TYPE) != NO_HEIGHT) for content in batch.column("content")]
            yield pa.RecordBatch.from_arrays([batch.column("file_name"), pa.array(known, pa.int32()), batch.column("content")],
                                             ["file_name", "n_points", "content"])

    return spark.read.format("binaryFile").option("pathGlobFilter", "[NS]*.hgt").load(folder) \
        .select(F.element_at(F.split("path", "/"), -1).alias("file_name"), "content") \
        .mapInArrow(counted, "file_name STRING, n_points INT, content BINARY")

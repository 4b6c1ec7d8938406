"""Recursively list and read image files on the executors.

Spark's built-in file sources list a tree in one process, ignore names starting with `_` or `.`, and
skip zero-byte files. Cameras produce such names, and an empty file must be reported as corrupt.
"""

from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from oddsmith.operators.reshaping import union_all
from oddsmith.runtime import materialize, shuffle_partitions, small_frame
from oddsmith.sources.files import qualify_path

FILES_PER_BATCH = 32

_ENTRY_SCHEMA = "file_path string, is_folder boolean"


def read_image_folder(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file under `path`, with its relative `file_path` and binary `content`.

    Executors read the files through Arrow, which supports mounted folders, HDFS, S3, GCS and Azure.
    """
    root = quote(qualify_path(spark, path), safe=":/@")
    n_partitions = shuffle_partitions(spark)
    folders_df = small_frame(spark, [("", True)], _ENTRY_SCHEMA)
    level_dfs = []
    while n_folders := folders_df.count():
        df = folders_df.repartition(min(n_folders, n_partitions), "file_path")
        level_dfs.append(
            materialize(df.mapInArrow(partial(_list_entries, root=root), _ENTRY_SCHEMA))
        )
        folders_df = level_dfs[-1].filter("is_folder")
    paths_df = (
        union_all(level_dfs)
        .filter("not is_folder")
        .repartition(n_partitions, "file_path")
    )
    return paths_df.mapInArrow(
        partial(_read_files, root=root), "file_path string, content binary"
    )


def _list_entries(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = fs.FileSystem.from_uri(root)
    for folder in (
        path for batch in batches for path in batch["file_path"].to_pylist()
    ):
        if entries := file_system.get_file_info(
            fs.FileSelector(f"{base_path}/{folder}".rstrip("/"))
        ):
            paths = [entry.path[len(base_path) + 1 :] for entry in entries]
            is_folder = [entry.type == fs.FileType.Directory for entry in entries]
            yield pa.record_batch({"file_path": paths, "is_folder": is_folder})


def _read_files(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = fs.FileSystem.from_uri(root)

    def read_file(path: str) -> bytes:
        with file_system.open_input_file(f"{base_path}/{path}") as file:
            return file.read()

    for batch in batches:
        for start in range(0, len(batch), FILES_PER_BATCH):
            paths = batch["file_path"][start : start + FILES_PER_BATCH].to_pylist()
            yield pa.record_batch(
                {"file_path": paths, "content": list(map(read_file, paths))}
            )

"""Read and write small files, such as model cards and networks, on any Hadoop file system."""

import json
import uuid
from contextlib import closing

from pyspark import RDD
from pyspark.sql import SparkSession

MAX_FILE_BYTES = 1 << 30


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, matching how Spark reports input files."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path, or None if the path is not local."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file rather than a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's immediate subfolders."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = file_system.listStatus(hadoop_path)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


class TemporaryFolder:
    """A uniquely named folder that is deleted by `remove` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/temporary-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


class Checkpoint:
    """An eager RDD checkpoint with explicit cleanup. By default, Spark keeps it indefinitely."""

    def __init__(self, spark: SparkSession, rdd: RDD):
        if rdd.isCheckpointed():
            raise ValueError("The RDD already has a checkpoint")
        rdd.checkpoint()
        rdd.count()
        self._file_system, self._location = _resolve_hadoop_path(
            spark, rdd.getCheckpointFile()
        )

    def remove(self) -> None:
        """Delete the checkpoint files. The RDD cannot be used afterwards."""
        self._file_system.delete(self._location, True)


def fingerprint(spark: SparkSession, path: str) -> tuple[str, int, int]:
    """Return the path, total size and modification time, used to detect a rewritten table."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    size_bytes = file_system.getContentSummary(hadoop_path).getLength()
    return (
        path,
        size_bytes,
        file_system.getFileStatus(hadoop_path).getModificationTime(),
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a file no larger than `MAX_FILE_BYTES`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"There is no file at {path}")
    if file_system.getFileStatus(hadoop_path).getLen() > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write or overwrite a file, creating parent folders as needed."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(content)


def read_json_file(spark: SparkSession, path: str):
    """Read and parse a JSON file."""
    return json.loads(read_bytes(spark, path))


def write_json_file(spark: SparkSession, path: str, value: dict | list) -> None:
    """Write a value as an indented JSON file. Dates are serialized as ISO strings."""
    write_bytes(spark, path, json.dumps(value, indent=2, default=str).encode() + b"\n")

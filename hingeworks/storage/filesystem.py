"""File utilities built on Hadoop's FileSystem API, so paths resolve as they do in Spark."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the JVM ``(FileSystem, Path)`` pair for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str, description: str) -> None:
    """Raise a descriptive ``FileNotFoundError`` if ``path`` does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{description} not found: {path}")


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute, escaped URI, resolved against the default file system."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly inside ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_hidden_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Map name to Arrow URI for the non-empty files at or directly in ``path`` that Spark skips."""
    fs, hadoop_path = resolve_path(spark, path)
    path_status = fs.getFileStatus(hadoop_path)
    statuses = (
        [path_status]
        if path_status.isFile()
        else fs.globStatus(hadoop_path.suffix("/[_.]*")) or []
    )
    files = (
        status.getPath() for status in statuses if status.isFile() and status.getLen()
    )
    uris = {
        file.getName(): to_arrow_uri(file.toUri().toASCIIString()) for file in files
    }
    return {name: uri for name, uri in uris.items() if name.startswith(("_", "."))}


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to the form expected by ``pyarrow.fs``."""
    return re.sub(r"^s3[an]:", "s3:", uri)


def read(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by renaming a temporary file. Never overwrites."""
    fs, hadoop_path = resolve_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not publish {path}")

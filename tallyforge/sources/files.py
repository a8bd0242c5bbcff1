"""File system utilities for any Hadoop-compatible path (HDFS, object storage, local disk)."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Join path segments with forward slashes, as URIs require on every platform."""
    return "/".join([str(folder).rstrip("/"), *parts])


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, using the session's credentials."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        jvm_path,
    )


def is_inside(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` is under ``folder``, comparing their fully qualified forms."""

    def qualify_path(raw_path: str) -> str:
        file_system, jvm_path = hadoop_path(spark, raw_path)
        return file_system.makeQualified(jvm_path).toString()

    return qualify_path(path).startswith(join_path(qualify_path(folder), ""))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or ``[]`` if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, folder)
    if not file_system.exists(jvm_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(jvm_path)
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.getContentSummary(jvm_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, jvm_path = hadoop_path(spark, path)
    with closing(file_system.open(jvm_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    file_system, jvm_path = hadoop_path(spark, path)
    temp_path = jvm_path.suffix(".draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if not file_system.rename(temp_path, jvm_path):
        raise OSError(f"could not write {path}")

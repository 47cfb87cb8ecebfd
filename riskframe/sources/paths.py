"""File utilities built on the Hadoop FileSystem API, so they work on any file system Spark supports."""

import re
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob, resolving the file system from the pattern."""
    fs, glob = _resolve_hadoop_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(glob) or ())


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically, so readers never see a partial write. Fail if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"Another writer has made {path}.")


def check_safe_to_overwrite(
    spark: SparkSession, path: str, own_prefixes: tuple[str, ...]
) -> None:
    """Raise ``FileExistsError`` unless ``path`` is new or contains only entries matching ``own_prefixes``.

    This lets a rerun overwrite its previous output while preventing data loss from a mistyped path.
    """
    names = (entry.rpartition("/")[2] for entry in find_paths(spark, f"{path}/*"))
    if is_file(spark, path) or not all(
        name.lstrip(".").startswith(own_prefixes) for name in names
    ):
        raise FileExistsError(
            f"{path} holds something other than an earlier output and will not be replaced."
        )

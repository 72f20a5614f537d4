"""Path and metadata file utilities for any Hadoop-compatible file system."""

import re
import uuid
from contextlib import closing

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

_GLOB_CHARACTER = re.compile(r"[{}\[\]*?\\]")


def is_glob(path: str) -> bool:
    """Return whether Spark would interpret the path as a glob pattern."""
    return _GLOB_CHARACTER.search(path) is not None


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


def split_path_list(paths: str) -> list[str]:
    """Split a comma-separated list of paths, preserving commas inside ``{a,b}`` or after ``\\``."""
    entries = [""]
    depth = 0
    for token in re.findall(r"\\.|.", paths, re.DOTALL):
        if token == "," and depth == 0:
            entries.append("")
        else:
            depth = max(0, depth + (token == "{") - (token == "}"))
            entries[-1] += token
    return entries


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark.sparkContext._jvm, name)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, normalised path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def validate_output_path(spark: SparkSession, path: str) -> None:
    """Fail fast if the output path is unspecified or already exists."""
    if not path:
        raise ValueError("an output path is required")
    if exists(spark, path):
        raise FileExistsError(f"output path already exists: {path}")


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted subdirectory names of ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    return sorted(
        status.getPath().getName() for status in statuses if status.isDirectory()
    )


def last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob, or ``None`` if nothing matches."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a small metadata file as text."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def make_staging_path(spark: SparkSession, path: str) -> str:
    """Return a unique staging path next to ``path``, to write to before calling ``commit_path``."""
    return f"{qualify_path(spark, path)}.{uuid.uuid4().hex}.draft"


def commit_path(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a staged file or directory to its final path, which must not already exist."""
    validate_output_path(spark, path)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.rename(_get_fs_and_path(spark, draft)[1], hadoop_path):
        raise OSError(f"cannot rename {draft} to {path}")


def publish_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a metadata file atomically, so that readers never see a partial write."""
    staging_path = make_staging_path(spark, path)
    fs, hadoop_path = _get_fs_and_path(spark, staging_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    commit_path(spark, staging_path, path)


def get_parquet_layout(spark: SparkSession, file: str) -> tuple[int, int]:
    """Return a Parquet file's size in bytes and its row group count."""
    fs, hadoop_path = _get_fs_and_path(spark, file)
    reader_class = _get_java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader")
    with closing(reader_class.open(fs.getConf(), hadoop_path)) as reader:
        return fs.getFileStatus(hadoop_path).getLen(), reader.getRowGroups().size()

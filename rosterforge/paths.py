"""File utilities built on the Hadoop FileSystem API, using the same schemes and credentials as Spark."""

import re
from contextlib import closing
from urllib.parse import quote, unquote

from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# Characters that Spark escapes as %XX in partition folder names.
_UNSAFE_IN_FOLDER_NAME = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def modified_at(spark: SparkSession, path: str) -> int | None:
    """Return a path's modification time in epoch milliseconds, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        fs.getFileStatus(hadoop_path).getModificationTime()
        if fs.exists(hadoop_path)
        else None
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    return modified_at(spark, path) is not None


def committed_at(spark: SparkSession, folder: str) -> int | None:
    """Return the modification time of a folder's `_SUCCESS` marker, or None if there is no marker."""
    return modified_at(spark, f"{folder}/_SUCCESS")


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    children = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(child.getPath().getName() for child in children)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small UTF-8 file, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating parent folders as needed."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder, creating parent folders as needed. The destination must not exist."""
    (fs, source), (_, target) = _resolve_hadoop_path(spark, path), _resolve_hadoop_path(
        spark, new_path
    )
    if not fs.exists(target.getParent()):
        fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"Cannot move {path} to {new_path}")


def remove_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a scratch folder. Use only on a folder that the caller just named and created."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI of a path, for use on any node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve an encoded URI to an Arrow file system and path, since Python tasks cannot use Hadoop's."""
    # Arrow uses the `s3` scheme where Hadoop uses `s3a`.
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@%"))


def open_in_task(uri: str) -> NativeFile:
    """Open a file for random-access reads, without inferring compression from its extension."""
    fs, path = resolve_arrow_path(uri)
    return fs.open_input_file(path)


def literal(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def escape_partition_value(value: str) -> str:
    """Escape a value as Spark does in partition folder names, which also prevents path traversal."""
    return (
        _UNSAFE_IN_FOLDER_NAME.sub(lambda match: f"%{ord(match[0]):02X}", value)
        or _HIVE_DEFAULT_PARTITION
    )


def unescape_partition_value(name: str) -> str:
    """Decode a value escaped by `escape_partition_value`."""
    return "" if name == _HIVE_DEFAULT_PARTITION else unquote(name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )

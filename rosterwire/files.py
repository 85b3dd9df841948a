"""File and directory operations using the Hadoop FileSystem API, so that any cluster path works.

Nothing is modified in place: new content is published to a new path by an atomic rename.
"""

from typing import Self
from uuid import uuid4

from pyspark.sql import SparkSession

# Spark's readers skip names that begin with an underscore.
_STAGING_PREFIX = "_pending"


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark.sparkContext._jvm, name)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path of an existing file or directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getPath().toString()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a directory's entries, or return an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    if len(paths) == 0:
        return []
    # Fetch the listing as a single string, "{folder/a,folder/b}", to avoid several Py4J calls per entry.
    listing = _get_java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return f",{listing[1:-1]}".split(
        f",{paths[0].getParent().toString().rstrip('/')}/"
    )[1:]


def _parent_dir(path: str) -> str:
    return path.rstrip("/").rpartition("/")[0] or "."


def make_staging_path(path: str) -> str:
    """Return a unique staging path next to ``path`` that Spark's readers skip."""
    return f"{_parent_dir(path)}/{_STAGING_PREFIX}-{uuid4().hex}"


def move_into_place(spark: SparkSession, prepared: str, path: str) -> None:
    """Atomically rename staged content to ``path``, which must not exist yet."""
    fs, source = _get_fs_and_path(spark, prepared)
    _, target = _get_fs_and_path(spark, path)
    if fs.exists(target):
        raise FileExistsError(f"{path} was written by another job in the meantime")
    if not fs.rename(source, target):
        raise OSError(f"could not rename {prepared} to {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a settings file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(
            _get_java_class(spark, "org.apache.commons.io.IOUtils").toByteArray(stream)
        ).decode()
    finally:
        stream.close()


def overwrite_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file in place, non-atomically. Use only for paths generated by the current run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically, so readers never see a partial write."""
    staging_path = make_staging_path(path)
    overwrite_text(spark, staging_path, text)
    move_into_place(spark, staging_path, path)


class ManagedDirectory:
    """A new, uniquely named directory under ``parent``. These are the only paths this library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent}/{prefix}-{uuid4().hex}"
        self._spark = spark

    @classmethod
    def hidden_beside(cls, spark: SparkSession, path: str) -> Self:
        return cls(spark, _parent_dir(path), _STAGING_PREFIX)

    def move_into_place(self, path: str) -> None:
        move_into_place(self._spark, self.path, path)
        self.path = path

    def remove(self) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

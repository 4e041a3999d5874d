"""File system operations missing from the DataFrame API, for any Hadoop file system the session can access."""

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI that resolves the same way on every node and in other libraries."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def require_paths(spark: SparkSession, paths: Iterable[str]) -> None:
    """Raise FileNotFoundError listing all missing paths, if there are any."""
    missing = [path for path in paths if not exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"No such input: {', '.join(missing)}")


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [child.getPath().getName() for child in fs.listStatus(hadoop_path)]


def has_data_files(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` directly contains any Spark part files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    children = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return any(child.getPath().getName().startswith("part-") for child in children)


def move_into(spark: SparkSession, folder: str, target: str) -> None:
    """Move the contents of `folder` into the `target` directory without overwriting. Safe to retry if interrupted."""
    fs, source_path = _resolve_hadoop_path(spark, folder)
    _, target_path = _resolve_hadoop_path(spark, target)
    moves = [(source_path, target_path)]
    if fs.exists(target_path):
        children = [child.getPath() for child in fs.listStatus(source_path)]
        moves = [
            (child, target_path.suffix(f"/{child.getName()}")) for child in children
        ]
    for src, dst in moves:
        if not fs.rename(src, dst):
            raise OSError(f"Could not move {src.toString()} to {dst.toString()}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


class OwnFolder:
    """A uniquely named temporary directory created under `parent`.

    These are the only paths this library deletes: at the end of a `with` block, or otherwise when
    the application exits.
    """

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        self.path = f"{parent.rstrip('/')}/groundtime-{purpose}-{uuid.uuid4().hex}"
        self._spark = spark
        self._store, self._location = _resolve_hadoop_path(spark, self.path)
        self._store.mkdirs(self._location)
        self._store.deleteOnExit(self._location)

    def __enter__(self) -> "OwnFolder":
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._store.delete(self._location, True)
        self._store.cancelDeleteOnExit(self._location)

    def publish(self, name: str, target: str) -> None:
        """Rename the completed file or subdirectory `name` to `target`, so readers never see a partial write."""
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(
            self._store.getUri(), self._store.getConf()
        )
        file_context.rename(
            hadoop.Path(self._location, name), hadoop.Path(target), options
        )

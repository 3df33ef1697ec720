"""Small file-system steps of the streaming jobs, on any file system that Spark can write to."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it doesn't exist."""
    path, system = _path(spark, folder)
    return [s.getPath().getName() for s in system.listStatus(path)] if system.exists(path) else []


def read_text(spark: SparkSession, path: str) -> str:
    found, system = _path(spark, path)
    stream = system.open(found)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create the file ``path`` in one step; False if another writer was first."""
    final, system = _path(spark, path)
    draft, _ = _path(spark, f"{path.rsplit('/', 1)[0]}/.{uuid4().hex}")
    stream = system.create(draft)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not system.exists(final) and system.rename(draft, final):
        return True
    system.delete(draft, False)
    return False


class OwnFolders:
    """Folders that this object has written, so that it can remove them again and no others."""

    def __init__(self):
        self.written: dict[str, int] = {}

    def add(self, path: str, step: int) -> str:
        self.written[path] = step
        return path

    def remove(self, spark: SparkSession, before: int, used: set[str] = frozenset()) -> None:
        """Remove those written before step ``before`` that are not among the used ones."""
        for path in [p for p, step in self.written.items() if step < before and p not in used]:
            found, system = _path(spark, path)
            system.delete(found, True)
            del self.written[path]

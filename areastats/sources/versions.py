"""Tables that are replaced as a whole.

Every version has a folder of its own, and a small numbered file says which folder it
is.  The file appears at once or not at all, so readers see the old version or the new
one, and a stopped writer leaves the old one current.  Earlier versions stay in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from areastats.session import shared_root
from areastats.sources.files import write_parquet


class Versions:
    """Versions below ``path``, in any file system that Spark can reach."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm, self._path = spark._jvm, path
        self._conf = spark._jsc.hadoopConfiguration()
        self._files = self._hadoop(path).getFileSystem(self._conf)

    def _hadoop(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def new_folder(self, kind: str = "") -> str:
        """A folder for the next version, which no other writer uses; its name starts with ``kind``."""
        return f"{self._path}/data/{kind}{uuid.uuid4().hex}"

    def numbers(self) -> list[int]:
        """Numbers of all versions, oldest first."""
        folder = self._hadoop(f"{self._path}/versions")
        names = [x.getPath().getName() for x in self._files.listStatus(folder)] if self._files.exists(folder) else []
        return sorted(int(name) for name in names if name.isdigit())

    def folder(self, number: int) -> str:
        """Folder of a version."""
        stream = self._files.open(self._hadoop(f"{self._path}/versions/{number:012d}"))
        try:
            return f"{self._path}/data/{stream.readUTF()}"
        finally:
            stream.close()

    def latest(self) -> tuple[int, str | None]:
        """Number and folder of the current version; 0 and None before the first one."""
        numbers = self.numbers()
        return (numbers[-1], self.folder(numbers[-1])) if numbers else (0, None)

    def publish(self, number: int, folder: str) -> bool:
        """Make ``folder`` version ``number``.  False if another writer was faster."""
        draft = self._hadoop(f"{self._path}/versions/draft-{uuid.uuid4().hex}")
        stream = self._files.create(draft, False)
        stream.writeUTF(folder.rpartition("/")[2])
        stream.close()
        options = self._jvm.org.apache.hadoop.fs.Options
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.getFileSystem(self._conf).getUri(), self._conf)
        target = self._hadoop(f"{self._path}/versions/{number:012d}")
        no_options = self._gateway_array(options)
        if not self._files.exists(target):
            try:
                context.rename(self._files.makeQualified(draft), self._files.makeQualified(target), no_options)
                return True
            except Exception as error:
                if "FileAlreadyExistsException" not in str(error):
                    raise
        self._files.delete(draft, False)
        return False

    def make_current(self, folder: str) -> None:
        """Make ``folder`` the next version, after those of any faster writers."""
        while not self.publish(self.latest()[0] + 1, folder):
            pass

    def _gateway_array(self, options):
        from pyspark import SparkContext
        return SparkContext._gateway.new_array(options.Rename, 0)


def table_path(spark: SparkSession, name: str) -> str:
    """Where the named table lies in the shared folder."""
    return f"{shared_root(spark)}/areastats/tables/{name}"


def replace_table(table: DataFrame, path: str) -> DataFrame:
    """Make ``table`` the current version at ``path`` and return it as stored."""
    versions = Versions(table.sparkSession, path)
    folder = versions.new_folder()
    stored = write_parquet(table, folder)
    versions.make_current(folder)
    return stored


def current_table(spark: SparkSession, path: str) -> DataFrame:
    """The current version of the table at ``path``."""
    folder = Versions(spark, path).latest()[1]
    if folder is None:
        raise FileNotFoundError(f"no table at {path}")
    return spark.read.parquet(folder)

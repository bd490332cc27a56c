"""Read and write small metadata files through the Spark session's Hadoop FileSystem."""

import re
import uuid
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import SparkSession


def escape_glob_path(uri: str) -> str:
    """Decode a URI from ``DataFrame.inputFiles`` and escape glob characters so that readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


class Folder:
    """A directory on HDFS, an object store or the local disk. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(str(location))
        self._system = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location = self._system.makeQualified(root).toString()

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def matching(self, pattern: str, last_only: bool = False) -> list[str]:
        """Return the relative paths that match a glob pattern, in ascending order."""
        statuses = self._system.globStatus(self._hadoop_path(self.path(pattern))) or []
        start = max(len(statuses) - 1, 0) if last_only else 0
        depth = len(PurePosixPath(pattern).parts)
        return [
            "/".join(statuses[i].getPath().toString().split("/")[-depth:])
            for i in range(start, len(statuses))
        ]

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._hadoop_path(self.path(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file into place. Raise if the file already exists."""
        target_path = self._hadoop_path(self.path(name))
        temp_path = self._hadoop_path(
            target_path.getParent(), f"_pending-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(self.path(name))

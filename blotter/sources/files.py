"""File listing and small text file I/O on any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession


class Files:
    """Hadoop FileSystem wrapper for the files under `root`. All names are relative to `root`."""

    def __init__(self, spark: SparkSession, root: str):
        path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = lambda name: path_class(f"{root}/{name}")
        self._system = self._path("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified root URI, including the scheme, for use by other processes."""
        return self._system.makeQualified(self._path("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._path(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern, in sorted order."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def read_last(self, pattern: str) -> str | None:
        """Return the text of the last file that matches a glob pattern, or None if there is no match."""
        statuses = self._system.globStatus(self._path(pattern))
        if not statuses:
            return None
        stream = self._system.open(statuses[len(statuses) - 1].getPath())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a new file atomically, so that readers never see a partial write."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        final_path = self._path(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(final_path) or not self._system.rename(
            temp_path, final_path
        ):
            raise FileExistsError(
                f"another application has just written {final_path}; run the job again"
            )

    def remove(self, name: str) -> None:
        """Recursively delete a file or directory created by the caller."""
        self._system.delete(self._path(name), True)

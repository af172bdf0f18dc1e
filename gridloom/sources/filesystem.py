"""File operations that Spark's readers and writers do not provide, built on the Hadoop FileSystem API."""

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


class Location:
    """A path on local disk, HDFS or an object store, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._make_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._make_path(str(path))
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._path)

    def matches_any(self) -> bool:
        """Return whether the path, treated as a glob, matches any file or directory."""
        return bool(self._files.globStatus(self._path))

    def is_folder(self) -> bool:
        """Return whether the path is a directory."""
        return self._files.isDirectory(self._path)

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._files.makeQualified(self._path).toUri().getPath()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this directory that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._make_path(self._path, pattern)) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in matches
        )

    def read_text(self) -> str:
        """Read a small text file into memory."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a new text file atomically by writing a temporary file and renaming it."""
        temp_path = self._make_path(self._path.getParent(), f"{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def move_to(self, path: str) -> None:
        """Move a file written by this application to its final path."""
        if not self._files.rename(self._path, self._make_path(path)):
            raise OSError(f"cannot move {self._path.toString()} to {path}")

    def remove_at_exit(self) -> None:
        """Mark the path for deletion on exit. Use only for directories created by this application."""
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the path recursively. Use only for directories created by this application."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


@dataclass(frozen=True)
class Manifest:
    """A small JSON file that lists the data directories of a store.

    Writers write data to new directories and then commit the next numbered manifest. Readers use the
    highest-numbered manifest, so partial writes from a failed job are never visible.
    """

    spark: SparkSession
    folder: str
    number: int
    content: dict

    @classmethod
    def latest(cls, spark: SparkSession, root: str) -> "Manifest":
        """Load the latest manifest, or return an empty one numbered 0 if the store has no commits."""
        manifest_dir = f"{root}/_manifests"
        file_names = Location(spark, manifest_dir).find("*.json")
        if not file_names:
            return cls(spark, manifest_dir, 0, {})
        content = json.loads(
            Location(spark, f"{manifest_dir}/{file_names[-1]}").read_text()
        )
        return cls(
            spark, manifest_dir, int(file_names[-1].removesuffix(".json")), content
        )

    def new_version(self) -> str:
        """Generate a name for the next data directory that does not collide with earlier failed attempts."""
        return f"v{self.number + 1:010d}-{uuid.uuid4().hex[:8]}"

    def commit(self, content: dict) -> None:
        """Commit the next manifest. Fails if a concurrent writer has already committed it."""
        Location(self.spark, f"{self.folder}/{self.number + 1:010d}.json").create_text(
            json.dumps(content)
        )

"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


def join(base_path: str, *parts: str) -> str:
    """Join path components onto a base path or URI."""
    return "/".join([base_path.rstrip("/"), *parts])


class Files:
    """Lightweight metadata operations using the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def is_empty(self, directory: str) -> bool:
        fs, hadoop_path = self._locate(directory)
        return not fs.listStatusIterator(hadoop_path).hasNext()

    def names(self, directory: str) -> list[str]:
        """List the names of the directory's direct children."""
        fs, hadoop_path = self._locate(directory)
        return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def make_temporary_folder(self, parent_dir: str, prefix: str) -> str:
        """Create a uniquely named directory under `parent_dir`, deleted on application exit."""
        path = join(parent_dir, f"{prefix}-{uuid.uuid4().hex}")
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return path

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to `target`, which must not already exist."""
        fs, source_path = self._locate(source)
        target_path = self._path_class(target)
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            raise OSError(f"{source} could not be moved to {target}")

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        self.publish_bytes(path, text.encode())

    def publish_bytes(self, path: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. Fail if `path` already exists."""
        fs, target_path = self._locate(path)
        temp_path = self._path_class(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if fs.exists(target_path) or not fs.rename(temp_path, target_path):
            raise FileExistsError(f"{path} was created by another writer")

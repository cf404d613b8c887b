"""File system operations that DataFrame readers and writers don't provide."""

from pyspark.sql import SparkSession


class Files:
    """Access to local disk, HDFS or an object store through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._jvm.org.apache.hadoop.fs.Path

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of `path`, as Spark would resolve it."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names_in(self, directory: str) -> list[str]:
        """Return the entry names in `directory`, or an empty list if it doesn't exist."""
        fs, hadoop_path = self._locate(directory)
        return (
            [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]
            if fs.exists(hadoop_path)
            else []
        )

    def read_text(self, path: str) -> str:
        """Return the content of a small text file, or an empty string if it doesn't exist."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return ""
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def discard(self, path: str, *, at_exit: bool = False) -> None:
        """Delete a scratch directory created by this run, either immediately or on application exit."""
        fs, hadoop_path = self._locate(path)
        if at_exit:
            fs.deleteOnExit(hadoop_path)
        else:
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)

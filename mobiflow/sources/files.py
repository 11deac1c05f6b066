"""File-system helpers over the Hadoop FileSystem API, so paths may be local or distributed."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


class OutputDirectoryError(OSError):
    """The output directory does not exist or cannot be listed."""


def normalise_dir(path: str) -> str:
    """Strip trailing slashes (a bare root stays '/')."""
    stripped = re.sub(r"/+$", "", path)
    return stripped or "/"


def join_path(directory: str, name: str) -> str:
    d = normalise_dir(directory)
    return f"{d}{name}" if d.endswith("/") else f"{d}/{name}"


class Fs:
    """A thin handle on the Hadoop FileSystem of one path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        jvm = spark.sparkContext._jvm
        self.jvm = jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self.conf)

    def path(self, p: str):
        return self.jvm.org.apache.hadoop.fs.Path(p)

    def is_dir(self, p: str) -> bool:
        jp = self.path(p)
        return bool(self.fs.exists(jp)) and bool(self.fs.getFileStatus(jp).isDirectory())

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self.path(p)))

    def list_files(self, p: str, prefix: str = "part-") -> list[str]:
        statuses = self.fs.listStatus(self.path(p))
        names = sorted(s.getPath().getName() for s in statuses
                       if s.isFile() and s.getPath().getName().startswith(prefix))
        return [join_path(p, n) for n in names]

    def write_text(self, p: str, text: str) -> None:
        out = self.fs.create(self.path(p), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, p: str) -> str:
        stream = self.fs.open(self.path(p))
        try:
            buf = self.jvm.java.io.ByteArrayOutputStream()
            self.jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, buf, self.conf, False)
            return bytes(buf.toByteArray()).decode("utf-8")
        finally:
            stream.close()

    def delete(self, p: str, recursive: bool = True) -> None:
        """Delete a path this run created (staging folders, temporary files)."""
        self.fs.delete(self.path(p), recursive)

    def replace(self, src: str, dst: str) -> None:
        """Move ``src`` onto ``dst`` in one rename, replacing an older ``dst``."""
        jvm = self.jvm
        self.fs.mkdirs(self.path(dst).getParent())
        fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(self.path(dst).toUri(), self.conf)
        opts = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        fc.rename(self.path(src), self.path(dst), opts)


def require_dir(spark: SparkSession, directory: str) -> str:
    """Normalise ``directory`` and fail unless it is an existing, listable directory."""
    d = normalise_dir(directory)
    try:
        ok = Fs(spark, d).is_dir(d)
    except Exception as exc:
        raise OutputDirectoryError(f'Output directory "{d}/" does not exist or is not accessible') from exc
    if not ok:
        raise OutputDirectoryError(f'Output directory "{d}/" does not exist or is not accessible')
    return d

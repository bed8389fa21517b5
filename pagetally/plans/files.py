"""Folder operations on the cluster file system (HDFS, object stores, local).

Publishing a report renames folders, which the DataFrame API cannot do, so this
one module reaches Hadoop's ``FileSystem`` through the session's JVM gateway.
It only renames, lists and checks; nothing here deletes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileOps:
    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self._conf)

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path(path)))

    def is_folder(self, path: str) -> bool:
        return self.exists(path) and bool(self._fs.getFileStatus(self._path(path)).isDirectory())

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs.rename(self._path(src), self._path(dst)))

    def mkdirs(self, path: str) -> bool:
        return bool(self._fs.mkdirs(self._path(path)))

    def list_names(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs.listStatus(self._path(path)))

    def write_text(self, path: str, text: str) -> None:
        """Write a small file, replacing nothing."""
        out = self._fs.create(self._path(path), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def write_marker(self, path: str, text: str) -> None:
        """Write a small file that appears under its name only when it is complete."""
        folder, _, name = path.rpartition("/")
        self.mkdirs(folder)
        unfinished = f"{folder}/_{name}-{uuid.uuid4().hex[:12]}.unfinished"
        self.write_text(unfinished, text)
        if self.exists(path) or not self.rename(unfinished, path):
            raise FileExistsError(f"could not write {path}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            while True:
                line = reader.readLine()
                if line is None:
                    break
                lines.append(str(line))
            return "\n".join(lines)
        finally:
            stream.close()

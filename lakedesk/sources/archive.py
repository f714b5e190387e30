"""Moving landed files into archive folders on a Hadoop-compatible file system.

Lake paths (``/Files/...``) are resolved under a root URI.  A move never
overwrites: when the target exists, the file goes to a free name next to it
(``<stem>-<landing_id>.<ext>``).  Every move is checked and reported.  Where
the lake is a mounted folder, every task can move files itself
(``MountedLake``); elsewhere moves are metadata operations issued from the
driver, as Spark's own output committers do (``LakeFileSystem``).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class Move:
    source: str
    target: str
    clash: bool
    moved: bool
    error: str | None


class LakeMoves:
    """Moves that never overwrite, on any file system that can look up, rename and make folders."""

    def __init__(self):
        self._made: set[str] = set()

    @staticmethod
    def _free_name(target: str, landing_id: int) -> str:
        folder, _, name = target.rpartition("/")
        stem, dot, ext = name.rpartition(".")
        if not dot or not stem:
            return f"{folder}/{name}-{landing_id}"
        return f"{folder}/{stem}-{landing_id}.{ext}"

    def archived_as(self, target: str, landing_id: int) -> str | None:
        """Where a landing that was to move to ``target`` lies now; None if it is at neither place."""
        return next((place for place in (self._free_name(target, landing_id), target) if self.exists(place)), None)

    def _ensure_folder(self, lake_folder: str) -> None:
        if lake_folder not in self._made:
            self._make_folder(lake_folder)
            self._made.add(lake_folder)

    def move(self, source: str, target: str, landing_id: int) -> Move:
        """Move one file; on a clash pick a free name; never overwrite.

        Two file-system calls in the common case: is the target taken, then
        the rename.  The source is looked at only when the rename fails.
        """
        try:
            clash = self.exists(target)
            final = self._free_name(target, landing_id) if clash else target
            if clash and self.exists(final):
                return Move(source, final, clash, False, "target exists" if self.exists(source) else "source missing")
            self._ensure_folder(final.rpartition("/")[0] + "/")
            ok = self._rename(source, final)
            if ok:
                return Move(source, final, clash, True, None)
            missing = not self.exists(source)
            return Move(source, final, clash, False, "source missing" if missing else "rename refused")
        except Exception as exc:  # reported per file; the run goes on
            # The Java exception carries the reason; its Python wrapper only names the call that failed.
            text = str(getattr(exc, "java_exception", None) or exc) or type(exc).__name__
            missing = "FileNotFoundException" in text or "does not exist" in text
            return Move(source, target, False, False, "source missing" if missing else text.splitlines()[0])


class MountedLake(LakeMoves):
    """A lake mounted as the folder ``root`` on every machine."""

    def __init__(self, root: str):
        super().__init__()
        self.root = root.rstrip("/")

    def exists(self, lake_path: str) -> bool:
        return os.path.exists(self.root + lake_path)

    def _make_folder(self, lake_folder: str) -> None:
        os.makedirs(self.root + lake_folder, exist_ok=True)

    def _rename(self, source: str, target: str) -> bool:
        try:
            os.rename(self.root + source, self.root + target)
        except FileNotFoundError:
            return False
        # Hadoop keeps a file's checksum beside it, under a hidden name.
        checksum, beside = (f"{self.root}{folder}/.{name}.crc" for folder, _, name in (source.rpartition("/"), target.rpartition("/")))
        if os.path.exists(checksum):
            os.rename(checksum, beside)
        return True


class LakeFileSystem(LakeMoves):
    """File operations on the lake rooted at ``root`` (a URI or absolute path)."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__()
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root + "/").getFileSystem(self._conf)

    def uri(self, lake_path: str) -> str:
        return self.root + lake_path

    def exists(self, lake_path: str) -> bool:
        return bool(self._fs.exists(self._Path(self.uri(lake_path))))

    def read_bytes(self, lake_path: str, offset: int, length: int) -> bytes:
        """``length`` bytes of a file from ``offset`` on; nothing before them is read."""
        stream = self._fs.open(self._Path(self.uri(lake_path)))
        try:
            stream.seek(offset)
            return bytes(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream, length))
        finally:
            stream.close()

    def _make_folder(self, lake_folder: str) -> None:
        self._fs.mkdirs(self._Path(self.uri(lake_folder)))

    def _rename(self, source: str, target: str) -> bool:
        return bool(self._fs.rename(self._Path(self.uri(source)), self._Path(self.uri(target))))

    def mounted(self) -> MountedLake | None:
        """The same lake for use within tasks, if it is a mounted folder."""
        root = self._fs.makeQualified(self._Path(self.root + "/")).toUri()
        return MountedLake(root.getPath()) if root.getScheme() == "file" else None

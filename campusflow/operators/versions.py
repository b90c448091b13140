"""Tables kept as versions, each published in one step.

A version's rows are written to a folder of their own first. The version exists once a
small file with its number names that folder, and creating that file fails if there is
one already. Two writers that start from the same version therefore never both succeed:
the later one finds its number taken, removes the rows it wrote and raises
:class:`Overtaken`. Going back to earlier rows is a new version that names their folder.

Layout: ``rows/<unique name>/`` (Parquet) and ``versions/<number>``.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


class Overtaken(RuntimeError):
    """Another writer published the version that this one was about to."""


def file_system(spark: SparkSession, path: str):
    """Hadoop path and file system of ``path``."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def publish(spark: SparkSession, path: str, text: str) -> bool:
    """Create the file ``path`` with its whole text in one step; False if it exists already."""
    target, fs = file_system(spark, path)
    draft, _ = file_system(spark, f"{path}.{uuid.uuid4().hex}.draft")
    out = fs.create(draft, False)
    out.write(text.encode())
    out.close()
    if fs.getScheme() != "file":
        # A rename onto an existing file is refused.
        ours = not fs.exists(target) and fs.rename(draft, target)
    else:
        try:
            os.link(draft.toUri().getPath(), target.toUri().getPath())
            ours = True
        except FileExistsError:
            ours = False
    if fs.exists(draft):
        fs.delete(draft, False)
    return bool(ours)


class VersionedTable:
    """The versions of one table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def versions(self) -> list[int]:
        """Numbers of all versions, ascending from 1."""
        p, fs = file_system(self.spark, f"{self.root}/versions")
        names = [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []
        return sorted(int(name) for name in names if name.isdigit())

    def entry(self, version: int) -> dict:
        """What is known of a version: its label, the folder of its rows, and the version it took back, if any."""
        p, fs = file_system(self.spark, f"{self.root}/versions/{version:012d}")
        file = fs.open(p)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8"))
        finally:
            file.close()

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of a version, by default the latest."""
        found = self.versions()
        if not found:
            raise FileNotFoundError(f"no version under {self.root}")
        return self.spark.read.parquet(f"{self.root}/{self.entry(version or found[-1])['rows']}")

    def write(self, rows: DataFrame, after: int, label: str) -> int:
        """Publish ``rows`` as the version that follows ``after``, from which they were made."""
        folder = f"rows/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.root}/{folder}")
        try:
            return self._publish(after + 1, {"label": label, "rows": folder})
        except Overtaken:
            p, fs = file_system(self.spark, f"{self.root}/{folder}")
            fs.delete(p, True)
            raise

    def take_back(self, version: int) -> int:
        """Publish the rows from before ``version``, which must be the latest and not the first."""
        if version != self.versions()[-1] or version == 1:
            raise ValueError(f"version {version} has none before it or others after it")
        return self._publish(version + 1, {"label": f"before version {version}", "rows": self.entry(version - 1)["rows"], "takes_back": version})

    def holds(self, label: str) -> bool:
        """Whether a version with this label was published and not taken back."""
        entries = {n: self.entry(n) for n in self.versions()}
        gone = {e.get("takes_back") for e in entries.values()}
        return any(e["label"] == label and n not in gone for n, e in entries.items())

    def _publish(self, version: int, entry: dict) -> int:
        if not publish(self.spark, f"{self.root}/versions/{version:012d}", json.dumps(entry)):
            raise Overtaken(f"version {version} of {self.root} was published by another writer")
        return version

"""Move files in runs that can be finished after a crash.

A run's moves are listed first. Publishing the list is the one step that decides whether
the run happened; from then on, any later run completes what is left of it. A move that
was made already is passed over, so carrying a list out twice does no harm. Nothing is
deleted: what has to leave a folder goes to another one.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from campusflow.operators.versions import VersionedTable, file_system, publish


def move_file(store: fs.FileSystem, source: str, target: str) -> None:
    """Move a file or folder unless that was done before."""
    def there(path: str) -> bool:
        return store.get_file_info(path).type != fs.FileType.NotFound

    if there(source):
        store.create_dir(posixpath.dirname(target), recursive=True)
        try:
            store.move(source, target)
        except OSError:
            # Another task may have made the same move in the meantime.
            if there(source):
                raise
    if not there(target):
        raise FileNotFoundError(f"neither {source} nor {target} exists")


class MoveJournal:
    """The runs that moved files below ``root``, kept in the folder ``name`` there."""

    def __init__(self, spark: SparkSession, root: str, name: str = "moves"):
        self.spark, self.root, self.folder = spark, root.rstrip("/"), f"{root.rstrip('/')}/{name}"
        self.lists = VersionedTable(spark, self.folder)

    def finish(self) -> int:
        """Carry out what is left of the latest run; returns its number, 0 if there is none.

        Earlier runs are complete, because every run starts by finishing the one before.
        """
        number = (self.lists.versions() or [0])[-1]
        done, store = file_system(self.spark, f"{self.folder}/done/{number:012d}")
        if number and not store.exists(done):
            moves = self.lists.read(number).filter("target is not null").select("source", "target")
            moves.mapInArrow(self._mover(), "target string").write.format("noop").mode("overwrite").save()
            publish(self.spark, f"{self.folder}/done/{number:012d}", "")
        return number

    def commit(self, moves: DataFrame, after: int, label: str) -> int:
        """List the ``moves`` of the run that follows run ``after``, without carrying them out.

        ``source`` and ``target`` are paths below the root; rows without a target only
        record what was left in place. Raises ``Overtaken`` if another run was listed first.
        """
        return self.lists.write(moves, after, label)

    def _mover(self):
        root = self.root

        def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store, base = fs.FileSystem.from_uri(root)
            for batch in batches:
                for source, target in zip(batch.column("source").to_pylist(), batch.column("target").to_pylist()):
                    move_file(store, f"{base}/{source}", f"{base}/{target}")
                yield batch.select(["target"])

        return move

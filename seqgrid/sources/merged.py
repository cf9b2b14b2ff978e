"""Tables that batches merge into by key.

Every batch writes its own rows to a new folder, cut into parts by key, and one
small log file then makes them count: a stopped batch leaves nothing behind that
a reader sees, and a batch that runs again is left out.  Readers fold the rows of
a part's folders into one row per key.  A part that has collected many folders is
rewritten as one, again switched over by a single log file, so the work for a
batch depends on the parts that it touches and not on the whole table.

One process writes to a table at a time; any number may read.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG = "version long, batch string, part string, folder string, files int, whole boolean, columns string"
# A part with this many folders is rewritten when the next batch arrives.
MOST_FOLDERS = 8
# Rows lie sorted in their files: numbers are written as differences to the row before, which takes little room.
PACKED = {"parquet.writer.version": "PARQUET_2_0", "compression": "zstd"}


class MergedTable:
    """A table under ``path``.

    ``merge`` folds rows into one per key and keeps their columns; the order and
    the split of its input must not matter.  ``part`` places a row by its key.
    """

    def __init__(self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame], part: Column):
        self.spark, self.path, self.merge, self.part = spark, path.rstrip("/"), merge, part
        self._made: set[str] = set()
        self._replaced: list[str] = []
        spark.createDataFrame([], LOG).write.mode("ignore").parquet(f"{self.path}/log")

    def _log(self) -> DataFrame:
        return self.spark.read.schema(LOG).parquet(f"{self.path}/log")

    def version(self) -> int:
        """How many changes the table has seen."""
        return self._log().agg(F.max("version")).first()[0] or 0

    def holds(self, batch: str | int) -> bool:
        return not self._log().where(F.col("batch") == str(batch)).isEmpty()

    def _entries(self) -> list[Row]:
        """The folders that count, per part."""
        rewritten = F.max(F.when(F.col("whole"), F.col("version"))).over(Window.partitionBy("part"))
        return (self._log().withColumn("since", F.coalesce(rewritten, F.lit(0)))
                .where("version >= since").orderBy("version").collect())

    def add(self, rows: DataFrame, batch: str | int) -> bool:
        """Merge ``rows``, one per key, in as ``batch``; a batch that the table already holds changes nothing.

        Rows that bring their ``part`` along are written as they are dealt.
        """
        if self.holds(batch):
            return False
        self._write(rows, str(batch), whole=False)
        self.compact(MOST_FOLDERS)
        return True

    def _write(self, rows: DataFrame, batch: str | None, whole: bool) -> None:
        folder, version = uuid4().hex, self.version() + 1
        schema = rows.drop("part").schema
        target, columns = f"{self.path}/data/{folder}", schema.json()
        if "part" not in rows.columns:
            # Rows of a part go to few tasks, so that a batch leaves few files; large parts are split.
            rows = rows.withColumn("part", self.part).hint("rebalance", "part")
        rows.write.options(**PACKED).partitionBy("part").parquet(target)
        self._made.add(folder)
        names = self.spark.read.schema(schema).parquet(target).inputFiles()
        files = Counter(re.search(r"/part=([^/]*)/", name)[1] for name in names)
        entries = [(version, batch, part, folder, n, whole, columns) for part, n in sorted(files.items())]
        entries = entries or [(version, batch, None, None, 0, False, columns)]
        self.spark.createDataFrame(entries, LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def read(self, parts: Iterable[str] | None = None, keep: Callable[[DataFrame], DataFrame] | None = None,
             merged: bool = True) -> DataFrame:
        """One row per key, of the given parts only if there are any given.

        ``keep`` leaves out keys before their rows are merged, so only those that are
        asked for are shuffled.  Without ``merged`` a key has a row for each batch that
        brought it, for readers that fold them on their own way.
        """
        entries, wanted = self._entries(), None if parts is None else set(parts)
        if not entries:
            raise ValueError(f"no batch has been added to {self.path}")
        return self._rows(entries, wanted, keep or (lambda rows: rows), self.merge if merged else (lambda rows: rows))

    def _rows(self, entries: list[Row], wanted: set[str] | None, keep: Callable[[DataFrame], DataFrame],
              merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
        columns = StructType.fromJson(json.loads(entries[-1].columns))
        folders = defaultdict(list)
        for e in entries:
            if e.part is not None and (wanted is None or e.part in wanted):
                folders[e.part].append(f"{self.path}/data/{e.folder}/part={e.part}")
        read = lambda paths: keep(self.spark.read.schema(columns).parquet(*paths))
        single = [p for paths in folders.values() if len(paths) == 1 for p in paths]
        several = [p for paths in folders.values() if len(paths) > 1 for p in paths]
        found = [read(single)] * bool(single) + [merge(read(several)).select(columns.names)] * bool(several)
        if not found:
            return self.spark.createDataFrame([], columns)
        return found[0] if len(found) == 1 else found[0].unionByName(found[1])

    def files(self) -> int:
        """How many data files a full read opens."""
        return sum(e.files for e in self._entries())

    def compact(self, least: int = 2) -> None:
        """Rewrite every part that has at least ``least`` folders as one; the rows stay the same."""
        entries = self._entries()
        folders = Counter(e.part for e in entries if e.part is not None)
        parts = {part for part, n in folders.items() if n >= least}
        if parts:
            self._write(self._rows(entries, parts, lambda rows: rows, self.merge), None, whole=True)
            self._replaced += [f"{self.path}/data/{e.folder}/part={e.part}" for e in entries
                               if e.part in parts and e.folder in self._made]

    def remove_replaced(self) -> None:
        """Delete files that compaction has replaced, as far as this object wrote them itself.

        Call it when no reader still uses an earlier state of the table.
        """
        for name in self._replaced:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self._replaced = []


def compact_stores(stores: dict[str, tuple[MergedTable, Callable[[], DataFrame], str]]) -> DataFrame:
    """Compact each store and report on it: ``store``, ``rows``, ``total``, ``files_before`` and ``files_after``.

    A store is its table, a function that reads its current rows, and the column
    of these that ``total`` adds up.  Replaced files are deleted once the new ones count.
    """
    found = []
    for name, (table, rows, column) in stores.items():
        before = table.files()
        table.compact()
        table.remove_replaced()
        n, total = rows().agg(F.count(F.lit(1)), F.sum(column)).first()
        found.append((name, n, total or 0, before, table.files()))
    return table.spark.createDataFrame(found, "store string, rows long, total long, files_before long, files_after long")

"""Stored tables that hold one row per key, though their figures arrive in increments.

Increments are added load by load and folded into the stored rows from time to
time. Below the table's root:

* ``increments/NAME``: a load that isn't folded yet;
* ``rows/ID``: stored rows, by UTC date;
* ``batches/ID``: which batches are folded, so that a late copy of one adds nothing;
* ``versions/N``: the folders that make up the table after fold N.

A fold writes new folders, then the version that names them. That one write
switches stored rows, batches and increments at once, so a fold that was
stopped anywhere has changed nothing and can run again. Readers see the newest
version and what was added since. One process folds a table at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.sources.results import PARTITION, utc_date

_ENTRY = "kind string, name string, path string"


@dataclass
class _Version:
    """A version's number, the folder of each date's rows, those of folded batches, and loads that it took in."""

    number: int = 0
    rows: dict[str, str] = field(default_factory=dict)
    batches: list[str] = field(default_factory=list)
    loads: set[str] = field(default_factory=set)


class FoldedTable:
    """A table below ``root`` with one row per ``keys``, whose other columns are merged by ``merges``.

    ``keys`` include the timestamp ``day``. ``batch`` names the columns that
    tell batches apart: rows equal in these and the keys are one increment
    written again, and a batch that was folded once is never folded again.
    Without them, ``merges`` must not mind repeated rows.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str],
                 merges: dict[str, Callable[[str], Column]], batch: Sequence[str] = ()):
        self.spark, self.root, self.keys, self.merges, self.batch = spark, root.rstrip("/"), list(keys), merges, list(batch)
        self._made: set[str] = set()
        self._replaced: set[str] = set()

    def add(self, increments: DataFrame, name: str | None = None) -> None:
        """Add a load. It counts from now on. A load of the same name that isn't folded yet is replaced."""
        self._write(increments.select(*self.batch, *self.keys, *self.merges), f"increments/{name or uuid.uuid4().hex}",
                    mode="overwrite")

    def read(self) -> DataFrame:
        """One row per key, with all increments that were added so far."""
        version = self._version()
        stored = self._stored(version, list(version.rows))
        added = self._added(version, self._waiting(version))
        parts = [part for part in (stored, added) if part is not None]
        if not parts:
            raise ValueError(f"nothing was added to {self.root} yet")
        return stored if added is None else self._merged(parts)

    def waiting(self) -> list[str]:
        """Names of the loads that aren't folded yet."""
        return self._waiting(self._version())

    def fold(self) -> None:
        """Merge the waiting loads into the stored rows of the dates they touch, and take them out of the increments."""
        version = self._version()
        loads = self._waiting(version)
        if not loads:
            return
        added = self._added(version, loads).withColumn(PARTITION, utc_date("day").cast("string"))
        dates = [row[0] for row in added.select(PARTITION).distinct().collect()]
        new = _Version(version.number + 1, dict(version.rows), list(version.batches), version.loads | set(loads))
        if dates:
            place = uuid.uuid4().hex
            parts = [self._stored(version, [date for date in dates if date in version.rows]), added.drop(PARTITION)]
            merged = self._merged([part for part in parts if part is not None])
            self._write(merged.withColumn(PARTITION, utc_date("day")).hint("rebalance", PARTITION), f"rows/{place}",
                        partition=PARTITION)
            new.rows |= {date: f"rows/{place}" for date in dates}
            if self.batch:
                self._write(self._increments(loads).select(*self.batch).distinct(), f"batches/{place}")
                new.batches.append(f"batches/{place}")
        self._commit(new)
        self._remove({f"increments/{load}" for load in loads} | self._replaced)
        # Readers that have just started may still need the rows that were replaced now.
        self._replaced = set(version.rows.values()) - set(new.rows.values())

    def _merged(self, parts: list[DataFrame]) -> DataFrame:
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        merged = rows.groupBy(*self.keys).agg(*[merge(name).alias(name) for name, merge in self.merges.items()])
        return merged.select(*[F.col(name).cast(kind).alias(name) for name, kind in parts[0].dtypes])

    def _increments(self, loads: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.root}/increments/{load}" for load in loads])

    def _stored(self, version: _Version, dates: list[str]) -> DataFrame | None:
        paths = [f"{self.root}/{version.rows[date]}/{PARTITION}={date}" for date in dates]
        return self.spark.read.parquet(*paths).select(*self.keys, *self.merges) if paths else None

    def _added(self, version: _Version, loads: list[str]) -> DataFrame | None:
        """The increments of the loads, each once, without those of batches that are folded."""
        if not loads:
            return None
        rows = self._increments(loads)
        if self.batch:
            rows = rows.dropDuplicates([*self.batch, *self.keys])
            if version.batches:
                folded = self.spark.read.parquet(*[f"{self.root}/{path}" for path in version.batches])
                rows = rows.join(folded, self.batch, "left_anti")
        return rows.select(*self.keys, *self.merges)

    def _waiting(self, version: _Version) -> list[str]:
        return sorted(name for name in self._complete("increments") if name not in version.loads)

    def _version(self) -> _Version:
        numbers = sorted(map(int, self._complete("versions")))
        if not numbers:
            return _Version()
        version = _Version(numbers[-1])
        for row in self.spark.read.schema(_ENTRY).json(f"{self.root}/versions/{numbers[-1]}").collect():
            if row.kind == "rows":
                version.rows[row.name] = row.path
            elif row.kind == "batches":
                version.batches.append(row.path)
            else:
                version.loads.add(row.name)
        return version

    def _commit(self, version: _Version) -> None:
        # Loads whose folders are gone can't come back as waiting ones.
        kept = version.loads & set(self._complete("increments"))
        entries = [("rows", date, path) for date, path in version.rows.items()]
        entries += [("batches", None, path) for path in version.batches] + [("load", name, None) for name in kept]
        self._write(self.spark.createDataFrame(entries, _ENTRY).coalesce(1), f"versions/{version.number}", form="json",
                    mode="overwrite")

    def _write(self, rows: DataFrame, place: str, form: str = "parquet", mode: str = "errorifexists",
               partition: str | None = None) -> None:
        writer = rows.write.mode(mode).format(form)
        (writer.partitionBy(partition) if partition else writer).save(f"{self.root}/{place}")
        self._made.add(place)

    def _path(self, place: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{place}")
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _complete(self, place: str) -> list[str]:
        """Names of the folders below ``place`` whose write has ended."""
        path, files = self._path(place)
        if not files.exists(path):
            return []
        names = [status.getPath().getName() for status in files.listStatus(path)]
        return [name for name in names if files.exists(self._path(f"{place}/{name}/_SUCCESS")[0])]

    def _remove(self, places: set[str]) -> None:
        """Delete folders that this object wrote; others stay on disk, though no version names them any more."""
        for place in places & self._made:
            path, files = self._path(place)
            files.delete(path, True)
            self._made.discard(place)

"""A keyed table kept current by upserts, stored as Parquet versions with commit markers.

Plain Parquet has no ``MERGE``, so each upsert writes a complete new version
(anti-join of the current version with the updates, plus the updates) into a
folder of its own, and then commits it by adding an empty marker file with the
folder's name:

* nothing that a reader may have open is ever replaced: folders and markers are
  written once, so reads succeed at any moment of a refresh;
* a firing that fails before its marker is there leaves the table as it was;
* versions are numbered by the caller (a firing instant or a micro-batch id). A
  retried firing starts from the same older version and commits its number
  again; the newest attempt counts;
* finding the newest version is one folder listing, without a Spark job;
* ``remove_superseded`` deletes versions that this object wrote and newer ones
  replaced, except those that readers have pinned.

One writer per table is assumed, and any number of readers.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quote_engine.schemas import CHANGES
from quote_engine.sources import markers

_COMMITS = "_commits"
_FIRINGS = "_firings"
_PINS = "_pins"


class KeyedTable:
    """A table with one row per ``key`` value, upserted in committed versions under ``path``.

    ``key`` is a column name or a list of them; keys match NULL-safely.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str | list[str] = "ccy_couple", schema: StructType = CHANGES
    ):
        self.spark = spark
        self.path = path
        self.key = key
        self.schema = schema
        self.written: list[str] = []

    def _place(self, *parts: str) -> str:
        return os.path.join(self.path, *parts)

    def _committed(self, before: int | None = None) -> str | None:
        """Folder name (version, attempt) of the newest committed version."""
        found = markers.names(self.spark, self._place(_COMMITS))
        return max((name for name in found if before is None or int(name.split("-")[0]) < before), default=None)

    def _read_folder(self, name: str | None) -> DataFrame:
        if name is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._place(f"v{name}"))

    def committed_version(self, before: int | None = None) -> int | None:
        """The newest committed version (optionally only those below ``before``)."""
        name = self._committed(before)
        return None if name is None else int(name.split("-")[0])

    def read(self, before: int | None = None) -> DataFrame:
        """The newest committed version, or an empty table when nothing is committed.

        Pin the version instead if the writer removes superseded ones while the rows are still being read.
        """
        return self._read_folder(self._committed(before))

    @contextmanager
    def pinned(self) -> Iterator[DataFrame]:
        """The newest committed version, which stays in place until the block ends."""
        while True:
            name = self._committed()
            if name is None:
                yield self._read_folder(None)
                return
            pin = self._place(_PINS, f"{name}-{uuid.uuid4().hex}")
            markers.add_marker(self.spark, pin)
            try:
                # A version whose marker went before the pin was there may be gone; a newer one has taken its place.
                if markers.exists(self.spark, self._place(_COMMITS, name)):
                    yield self._read_folder(name)
                    return
            finally:
                markers.delete(self.spark, pin)

    def write_version(self, rows: DataFrame, version: int) -> None:
        """Writes ``rows`` to a new folder and commits it as ``version``."""
        attempts = [name for name in markers.names(self.spark, self.path) if name.startswith(f"v{version:020d}-")]
        attempt = max((int(name.split("-")[1]) for name in attempts), default=-1) + 1
        name = f"{version:020d}-{attempt:04d}"
        rows.select(*self.schema.fieldNames()).write.parquet(self._place(f"v{name}"))
        markers.add_marker(self.spark, self._place(_COMMITS, name))
        self.written.append(name)

    def initialize(self, rows: DataFrame, version: int = 0) -> None:
        """Commits ``rows`` as the starting version, unless a version is already committed."""
        if self._committed() is None:
            self.write_version(rows, version)

    def firing_version(self, query: str, number: int) -> int:
        """The version of firing ``number`` of the streaming query with this id.

        A firing seen before gets its old version again; a new one gets the next free version, so a query that starts
        afresh builds on what others wrote.
        """
        fired = [name.rsplit(".", 2) for name in markers.names(self.spark, self._place(_FIRINGS))]
        found = [int(version) for known, count, version in fired if (known, int(count)) == (query, number)]
        if found:
            return max(found)
        version = max([int(version) for _, _, version in fired] + [self.committed_version() or 0]) + 1
        markers.add_marker(self.spark, self._place(_FIRINGS, f"{query}.{number}.{version}"))
        return version

    def upsert(self, updates: DataFrame, version: int) -> None:
        """Inserts new keys and overwrites known ones; never deletes.

        The base is the newest version below ``version``, so a retried firing
        applies the same updates to the same base.
        """
        base = self.read(before=version)
        self.write_version(upsert_rows(base, updates.select(*self.schema.fieldNames()), self.key), version)

    def remove_superseded(self, keep: int = 2) -> int:
        """Deletes the versions that this object wrote, except the newest ``keep`` and pinned ones; returns how many.

        A retried firing needs the version before its own, so ``keep`` is 2 at least. Pinned versions go with a later
        call. Versions that other runs wrote stay.
        """
        old, removed = sorted(self.written)[: -max(keep, 2)], 0
        for name in old:
            # The marker goes first, so that no reader can choose the version any more.
            markers.delete(self.spark, self._place(_COMMITS, name))
        pins = markers.names(self.spark, self._place(_PINS)) if old else []
        for name in old:
            if not any(pin.startswith(f"{name}-") for pin in pins):
                markers.delete(self.spark, self._place(f"v{name}"))
                self.written.remove(name)
                removed += 1
        return removed


def upsert_rows(target: DataFrame, updates: DataFrame, key: str | list[str] = "ccy_couple") -> DataFrame:
    """The upsert as a pure DataFrame: target rows whose key is not updated, plus the updates.

    Keys match NULL-safely, so a NULL key value is a key like any other.
    """
    keys = [key] if isinstance(key, str) else list(key)
    fresh = updates.select(*target.columns)
    old = target.alias("_old")
    new = fresh.select(*keys).alias("_new")
    match = reduce(lambda a, b: a & b, [F.col(f"_old.{k}").eqNullSafe(F.col(f"_new.{k}")) for k in keys])
    kept = old.join(new, match, "left_anti").select(*[F.col(f"_old.{c}") for c in target.columns])
    return kept.unionByName(fresh)

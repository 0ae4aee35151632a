"""The target: a catalog table with one partition per batch, the text ``process_date``.

``spark.table(name)`` and ``SELECT * FROM name`` return it like any other table.  A write puts
its rows into a new folder below the table's location and then points the partitions of its
batches there, each in one step.  A reader sees a batch as it was or as it is, and a job that
stops at any moment leaves every batch in one of these states; run again, it does the rest.
Folders that no partition uses any more stay on disk for whoever looks after the storage.

The catalog must outlive the session for the table to: on a cluster that is its metastore.
Keys stay the text they were written as (``2019-7-14`` stays ``2019-7-14``).  A single writer
per table is assumed.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsload import spec
from obsload.functions.times import DATE_TEXT_PATTERN
from obsload.session import scratch_root

LARGEST_ID = "largest_id"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def sql_text(value: str | None) -> str:
    """A text as an SQL literal."""
    return "NULL" if value is None else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def has_key(keys: Iterable[str | None]) -> Column:
    """Whether a row belongs to one of the batches ``keys``, compared exactly."""
    texts = [key for key in keys if key is not None]
    named = F.coalesce(F.col("process_date").isin(texts), F.lit(False))
    return named | F.col("process_date").isNull() if None in keys else named


class TargetTable:
    """The table ``name``, its batches stored below ``location``.

    The schema defaults to the 15 target columns; the streaming jobs keep clean batches
    and counts in the same way.  ``row_key`` orders rows inside a batch when written."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        schema: T.StructType = spec.TARGET_SCHEMA,
        row_key: str | None = "datetime_event",
    ):
        self.spark = spark
        self.name = name
        self.location = location.rstrip("/")
        self.schema = schema
        self.columns = [f.name for f in schema.fields]
        self.row_key = row_key if row_key in self.columns else None
        self.required = spec.TARGET_NOT_NULL if schema == spec.TARGET_SCHEMA else []

    # -- existence ---------------------------------------------------------------------
    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def ensure(self) -> "TargetTable":
        """Create the table with its declared columns unless it exists; an existing one keeps
        its rows."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet PARTITIONED BY (process_date) LOCATION {sql_text(self.location)}"
        )
        return self

    # -- reads -------------------------------------------------------------------------
    def read(self) -> DataFrame:
        """All stored rows, columns in declared order."""
        return self.spark.table(self.name)

    def keys(self) -> set[str | None]:
        """The keys of all stored batches, from the catalog alone."""
        found = (r[0].removeprefix("process_date=") for r in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect())
        return {None if key == NULL_PARTITION else unquote(key) for key in found}

    def read_batches(self, first: str, last: str) -> DataFrame:
        """Stored rows whose batch key, read as a date (unpadded allowed), lies in
        ``[first, last]``.  The predicate touches only the partition column, so Spark
        reads only the partitions of the range."""
        f, l = spec.as_date(first), spec.as_date(last)
        key = F.col("process_date")
        as_date = F.when(key.rlike(DATE_TEXT_PATTERN), F.try_to_date(key, "yyyy-M-d"))
        return self.read().where(as_date.between(F.lit(f), F.lit(l)))

    def max_id(self) -> int:
        """Largest stored id, 0 when the table is empty.  Kept as a table property; the rows are
        only read when a write may have removed the largest one."""
        kept = {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()}
        if LARGEST_ID not in kept:
            largest = int(self.read().agg(F.max("id")).collect()[0][0] or 0)
            self._keep_largest_id(largest)
            return largest
        return int(kept[LARGEST_ID])

    def _keep_largest_id(self, largest: int) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ('{LARGEST_ID}' = '{largest}')")

    # -- writes ------------------------------------------------------------------------
    def _store(self, rows: DataFrame, arranged: bool, validate: bool) -> tuple[dict[str | None, str], int]:
        """Write rows to a new folder, which no reader sees yet.  Returns each batch's folder and
        the largest id, both noted while writing, like nulls in required columns.

        An explicit partition count keeps the write spread over tasks: left to adaptive
        coalescing, a small write of many batches would create every file in one task."""
        rows = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
        rows = rows.withColumn("process_date", F.nullif("process_date", F.lit("")))
        if not arranged:
            order = ["process_date"] + ([self.row_key] if self.row_key else [])
            rows = rows.repartitionByRange(int(self.spark.conf.get("spark.sql.shuffle.partitions")), *order)
        seen = Observation()
        nulls = {c: F.count_if(F.col(c).isNull()) for c in (self.required if validate else [])}
        rows = rows.observe(
            seen,
            F.collect_set("process_date").alias("_keys"),
            F.count_if(F.col("process_date").isNull()).alias("_unnamed"),
            (F.max("id") if "id" in self.columns else F.lit(None).cast("long")).alias("_largest"),
            *[n.alias(c) for c, n in nulls.items()],
        )
        plain, key = r"^[0-9-]+$", F.col("process_date")
        folder = F.when(key.isNull(), "none").when(key.rlike(plain), key).otherwise(F.concat(F.lit("x"), F.hex(key)))
        load = f"{self.location}/load={uuid.uuid4().hex}"
        rows.withColumn("batch", folder).drop("process_date").write.partitionBy("batch").parquet(load)
        bad = {c: seen.get[c] for c in nulls if seen.get[c]}
        if bad:
            raise ValueError(f"new rows violate NOT NULL columns: {bad}")
        found = {k: k if re.match(plain, k) else "x" + k.encode().hex().upper() for k in seen.get["_keys"]}
        if seen.get["_unnamed"]:
            found[None] = "none"
        return {k: f"{load}/batch={name}" for k, name in found.items()}, seen.get["_largest"] or 0

    def _publish(self, folders: dict[str | None, str], emptied: set[str | None], largest: int) -> None:
        """Point each batch of ``folders`` to its folder and remove the ``emptied`` ones."""
        before, stored = self.max_id() if "id" in self.columns else 0, self.keys()
        # Unknown until all is done, so that a stop in between cannot leave too small a number.
        self.spark.sql(f"ALTER TABLE {self.name} UNSET TBLPROPERTIES IF EXISTS ('{LARGEST_ID}')")
        new = [f"PARTITION (process_date = {sql_text(k)}) LOCATION {sql_text(folders[k])}" for k in folders.keys() - stored]
        if new:
            self.spark.sql(f"ALTER TABLE {self.name} ADD {' '.join(new)}")
        for key in folders.keys() & stored:
            self.spark.sql(f"ALTER TABLE {self.name} PARTITION (process_date = {sql_text(key)}) SET LOCATION {sql_text(folders[key])}")
        gone = [f"PARTITION (process_date = {sql_text(k)})" for k in emptied & stored]
        if gone:
            self.spark.sql(f"ALTER TABLE {self.name} DROP {', '.join(gone)}")
        if largest >= before:
            self._keep_largest_id(largest)

    def append(self, rows: DataFrame, arranged: bool = False, validate: bool = True) -> None:
        """Add rows to their batches, matching columns by name.  Batches that hold rows already
        are written anew with both.  ``arranged`` rows lie in partitions ordered by batch and are
        written as they lie.  Nulls in required columns are refused unless not to ``validate``."""
        stored = self.keys()
        if stored:
            grown = {r[0] for r in rows.select(F.nullif("process_date", F.lit(""))).distinct().collect()} & stored
            if grown:
                rows, arranged = self.read().where(has_key(grown)).unionByName(rows.select(*self.columns)), False
        folders, largest = self._store(rows, arranged, validate)
        self._publish(folders, set(), largest)

    def replace_batches(self, new_rows: DataFrame, keys: Iterable[str | None], arranged: bool = False, validate: bool = True) -> None:
        """Make each batch of ``keys`` (matched exactly) hold exactly its rows of ``new_rows``;
        every other batch is left alone.

        ``new_rows`` may be computed from this very table.  For the rest see :meth:`append`."""
        keys = set(keys)
        folders, largest = self._store(new_rows.where(has_key(keys)), arranged, validate)
        self._publish(folders, keys - folders.keys(), largest)

    def clear_batches(self, keys: Iterable[str | None]) -> None:
        """Remove every row of the given batch keys (matched exactly); other batches stay."""
        self._publish({}, set(keys), -1)

    def clear_batch(self, process_date: str, exact: bool = False) -> None:
        """Remove every row of one batch key; other batches stay.

        The key is normalised to ``yyyy-MM-dd`` unless ``exact``, which removes a key
        stored as other text, such as ``2019-7-14``."""
        self.clear_batches([str(process_date) if exact else spec.date_text(process_date)])


def stage(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint under the session's checkpoint folder,
    cutting its lineage, so that it is computed once and a lost executor does not recompute
    it.  Spark can remove these files itself
    (``spark.cleaner.referenceTracking.cleanCheckpoints``)."""
    scratch_root(spark)
    return df.checkpoint(eager=True)


def import_target(spark: SparkSession, rows: DataFrame, name: str, location: str) -> TargetTable:
    """Store existing rows, as they are, as the new table ``name``."""
    table = TargetTable(spark, name, location)
    if table.exists():
        raise ValueError(f"the table {name} already exists")
    table.ensure().append(rows, validate=False)
    return table

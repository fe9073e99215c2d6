"""Tables that are replaced or merged while others read them.

``Editions`` keeps whole tables: each edition is written to a folder of its
own, and becomes the current one when a line in the manifest names it.  A job
that fails before that line leaves the former edition in place.

``KeyedTable`` keeps one row per key and takes changes in batches.  A batch
is written under its own id, so applying it again after a failure writes the
same rows again.  Once the rows written since the last snapshot reach a share
of its size, both are merged into a new snapshot; a read merges the current
snapshot with the few batches after it.  Former editions are kept, for
readers that still use them, and can be removed once those have finished.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST = "number bigint, edition string, through bigint, row_count bigint"


class Editions:
    """The editions of a table under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path, schema
        self.manifest = os.path.join(path, "manifest")
        self._note(Row(0, None, -1, 0), "ignore")

    def _note(self, row: Row, mode: str) -> None:
        self.spark.createDataFrame([row], MANIFEST).coalesce(1).write.mode(mode).json(self.manifest)

    def current(self) -> Row:
        """The manifest's last line; ``edition`` is None while nothing was published."""
        return self.spark.read.schema(MANIFEST).json(self.manifest).orderBy(F.desc("number")).first()

    def publish(self, table: DataFrame, through: int = 0, partition_by: tuple[str, ...] = ()) -> None:
        """Write ``table`` and make it the current edition, which holds all batches up to ``through``."""
        edition = uuid.uuid4().hex
        folder = os.path.join(self.path, edition)
        table.write.partitionBy(*partition_by).parquet(folder)
        rows = self.spark.read.schema(self.schema).parquet(folder).count()
        self._note(Row(self.current().number + 1, edition, through, rows), "append")

    def read(self, current: Row | None = None) -> DataFrame:
        edition = (current or self.current()).edition
        if edition is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(os.path.join(self.path, edition))


class KeyedTable:
    """One row per key under ``path``, merged from batches.

    ``merge`` reduces rows of ``schema`` to one row per key and must give the
    same result whether it takes all rows at once or its own results again.
    A snapshot is due when the batches after the last one hold more than
    ``share`` of its rows."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame], share: float = 0.25):
        self.spark, self.schema, self.merge, self.share = spark, schema, merge, share
        self.snapshots = Editions(spark, os.path.join(path, "snapshots"), schema)
        self.batches = os.path.join(path, "batches")
        batch_schema = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
        spark.createDataFrame([], batch_schema).write.mode("ignore").partitionBy("batch_id").parquet(self.batches)
        self.batch_schema = batch_schema

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])

    def _merged(self, rows: DataFrame) -> DataFrame:
        return self._typed(self.merge(rows))

    def _after(self, current: Row) -> DataFrame:
        """Rows of the batches that ``current`` does not hold yet."""
        return self.spark.read.schema(self.batch_schema).parquet(self.batches).where(F.col("batch_id") > current.through)

    def _all(self, current: Row) -> DataFrame:
        return self.snapshots.read(current).unionByName(self._after(current).drop("batch_id"))

    def apply(self, rows: DataFrame, batch_id: int | None = None, merged: bool = False) -> None:
        """Merge a batch into the table.  A batch whose id was applied before
        changes nothing; without an id it counts as a new one.  ``merged``
        says that ``rows`` has one row per key already, which saves grouping
        them, and holding their groups, once more."""
        current = self.snapshots.current()
        if batch_id is None:
            batch_id = max(current.through, self._after(current).agg(F.max("batch_id")).first()[0] or 0) + 1
        if batch_id <= current.through:
            return
        rows = self._typed(rows) if merged else self._merged(rows)
        after = self._after(current)
        if current.edition is None and after.isEmpty():  # the first rows are a snapshot by themselves
            self.snapshots.publish(rows, batch_id)
            return
        batch = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.batches)
        if self._after(current).count() > self.share * current.row_count:
            self.snapshots.publish(self._merged(self._all(current)), batch_id)

    def read(self) -> DataFrame:
        """The table as of the last applied batch: one row per key."""
        current = self.snapshots.current()
        if self._after(current).isEmpty():
            return self.snapshots.read(current)
        return self._merged(self._all(current))

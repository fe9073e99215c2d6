"""A dated history of the roster.

The roster export shows only today's teams.  Kept by date, the exports tell
which team an agent belonged to on any day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salesboard.functions.dates import date_literal
from salesboard.sources.schemas import STAFF
from salesboard.sources.sinks import write_partitioned

EXPORTS = T.StructType([*STAFF.fields, T.StructField("taken_on", T.DateType())])


class RosterHistory:
    """Roster exports by the day they were taken, stored under ``path``.

    A day has one export: taking in the same export again changes nothing,
    and a corrected one takes the place of that day's former one.  Other days
    are not written again."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def add(self, roster: DataFrame, taken_on: dt.date) -> None:
        """Keep ``roster`` as the export of one day."""
        export = roster.select(*STAFF.names).withColumn("taken_on", date_literal(taken_on))
        write_partitioned(export, self.path, ["taken_on"], replace_partitions=True)

    def read(self) -> DataFrame:
        """All exports, each row with the day it was ``taken_on``."""
        return self.spark.read.schema(EXPORTS).parquet(self.path)

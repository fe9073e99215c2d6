"""One trusted roster: each person once, with manager and director by code.

People whose place in a team is unclear are quarantined with the reason, so
that nobody's sales move to a wrong team unseen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesboard.functions.text import trimmed_fold
from salesboard.operators.keyed_table import Editions
from salesboard.sources.schemas import STAFF

PLACED = ("code string, name string, title string, channel string, phone string, status string, started_at timestamp_ntz, "
          "manager_code string, director_code string, reason string, trusted boolean")
KEPT = ["name", "title", "channel", "phone", "status", "started_at"]


def key(column: str) -> Column:
    """How roster text is compared: without case, accents and outer spaces; empty text is NULL."""
    return F.nullif(trimmed_fold(column), F.lit(""))


def heads(staff: DataFrame, title: str, role: str) -> DataFrame:
    """The people with ``title`` in their title: their number by name, and one of their codes."""
    holders = staff.where(key("title").contains(title)).groupBy(key("name").alias(f"{role}_key"))
    return holders.agg(F.count_distinct(F.trim("code")).alias(f"{role}s"), F.min(F.trim("code")).alias(f"{role}_code")).where(f"{role}_key is not null")


def place(staff: DataFrame) -> DataFrame:
    """One row per staff code with the codes of manager and director, or the
    reason why the person's place is unclear.

    Rows of a code that disagree in any other column are a conflict: the
    person then has neither manager nor director."""
    compared = F.struct(*[F.col(f.name) if f.dataType != T.StringType() else key(f.name).alias(f.name) for f in STAFF if f.name != "code"])
    people = staff.groupBy(F.trim("code").alias("code")).agg(
        F.min(F.struct(*KEPT)).alias("row"), F.min(compared).alias("key"), (F.min(compared) != F.max(compared)).alias("conflict"))
    people = people.select("code", "row.*", "conflict", F.col("key.title").alias("title_key"),
                           F.col("key.manager").alias("manager_key"), F.col("key.director").alias("director_key"))
    found = people.join(heads(staff, "bdm", "manager"), "manager_key", "left").join(heads(staff, "bdd", "director"), "director_key", "left")
    only = lambda role: F.when(~F.col("conflict") & (F.col(f"{role}s") == 1), F.col(f"{role}_code")).alias(f"{role}_code")
    reason = (F.when(F.col("conflict"), "conflicting_rows")
              .when(F.col("manager_key").isNull() & F.col("title_key").isin("dsa", "agency"), "no_manager")
              .when(F.col("manager_key").isNotNull() & F.col("managers").isNull(), "unknown_manager")
              .when(F.col("managers") > 1, "several_managers")
              .when(only("director").isNull() & ~F.coalesce(F.col("title_key").contains("bdd"), F.lit(False)), "no_director"))
    return found.select("code", *KEPT, only("manager"), only("director"), reason.alias("reason"), reason.isNull().alias("trusted"))


class TrustedRoster:
    """The trusted roster and the quarantine stored under ``path``, written together as one edition."""

    def __init__(self, spark: SparkSession, path: str):
        self.placed = Editions(spark, path, T.StructType.fromDDL(PLACED))

    def load(self, staff: DataFrame) -> None:
        """Replace the stored roster by ``staff``; the same roster gives the same rows again."""
        self.placed.publish(place(staff), partition_by=("trusted",))

    def roster(self) -> DataFrame:
        """The people whose place is clear."""
        return self.placed.read().where("trusted").drop("trusted", "reason")

    def quarantine(self) -> DataFrame:
        """All others, each with the reason."""
        return self.placed.read().where("not trusted").drop("trusted")

    def all(self) -> DataFrame:
        """Both together; trusted people have no reason."""
        return self.placed.read().drop("trusted")

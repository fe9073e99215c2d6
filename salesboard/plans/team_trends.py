"""Team sales against last month."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesboard.config import ReportConfig
from salesboard.functions.dates import ts_literal
from salesboard.operators.attribution import has_director
from salesboard.operators.hierarchy import manager_rows
from salesboard.plans.reports import month_agent_totals
from salesboard.sources.tables import Inputs

MEASURES = ("this_month", "prev_month", "same_period")

TEAM_AMOUNT = "decimal(38,2)"


def team_month_over_month(inputs: Inputs, cfg: ReportConfig) -> DataFrame:
    """Converted sales of every team in the manager report: this month, last
    month, and last month up to the same day.  A team without rated sales has NULL."""
    last_month_end = cfg.as_of.replace(day=1) - dt.timedelta(days=1)
    same_day = last_month_end.replace(day=min(cfg.as_of.day, last_month_end.day))
    earlier = replace(cfg, as_of=last_month_end)
    until_same_day = replace(inputs, payments=inputs.payments.where(F.col("paid_at") < ts_literal(same_day + dt.timedelta(days=1))))

    sales = None
    for name, source, period in zip(MEASURES, (inputs, inputs, until_same_day), (cfg, earlier, earlier)):
        part = month_agent_totals(source, period, "manager").select("manager", F.col("converted_sales").alias(name))
        sales = part if sales is None else sales.unionByName(part, allowMissingColumns=True)
    sales = sales.groupBy(F.col("manager").alias("name")).agg(*[F.sum(m).alias(m) for m in MEASURES])

    managers = has_director(manager_rows(inputs.staff, cfg.manager_marker), cfg.no_director)
    named = managers.join(inputs.staff.select(F.col("manager").alias("name")), "name", "left_semi")
    teams = named.join(sales, "name", "left").groupBy("code", "name", "title", "start_date", "director").agg(
        *[F.sum(m).cast("decimal(38,6)").alias(m) for m in MEASURES])
    return teams.withColumn("change", (F.col("this_month") - F.col("prev_month")).cast("decimal(38,6)"))


def team_sales_at_sale_date(payments: DataFrame, exports: DataFrame) -> DataFrame:
    """Per month and team, the amount that its agents sold while they
    belonged to it (``amount_then``) and the amount that today's roster gives it (``amount_now``).

    ``exports`` is the dated history of the roster (see ``RosterHistory``).  A
    payment belongs to the latest export taken on or before its day, or to the
    first one if it is older than all.  Payments are summed per phone, month
    and export before they meet the roster."""
    days = F.array(*[F.lit(r.taken_on) for r in exports.select("taken_on").distinct().collect()]).cast("array<date>")
    paid_on = F.col("paid_at").cast("date")
    daily = payments.where("paid_at is not null and seller_phone is not null").groupBy("seller_phone", paid_on.alias("day")).agg(F.sum("amount").alias("amount"))
    then = F.coalesce(F.array_max(F.filter(days, lambda day: day <= F.col("day"))), F.array_min(days))
    sums = daily.groupBy("seller_phone", F.trunc("day", "month").alias("month"), then.alias("then"), F.array_max(days).alias("now")).agg(F.sum("amount").alias("amount"))
    none = F.lit(None).cast(TEAM_AMOUNT)
    uses = F.array(*[F.struct(F.col(export).alias("taken_on"), first.cast(TEAM_AMOUNT).alias("amount_then"), second.cast(TEAM_AMOUNT).alias("amount_now"))
                     for export, first, second in (("then", F.col("amount"), none), ("now", none, F.col("amount")))])
    used = sums.select(F.col("seller_phone").alias("phone"), "month", F.inline(uses))
    teams = exports.where("phone is not null").select("phone", "taken_on", "manager")
    total = lambda c: F.sum(c).cast(TEAM_AMOUNT).alias(c)
    return used.join(teams, ["phone", "taken_on"]).groupBy("month", "manager").agg(total("amount_then"), total("amount_now"))

"""Rolling sales up the two-level hierarchy: agents, managers, directors.

The hierarchy is stored as names: each roster row names its level-1 manager
and its level-2 manager (the director).  Two kinds of name equality are in
use and both are kept on purpose:

* team sums and headcount match the manager's name exactly;
* active agents and prior-period amounts match after ``fold`` (case and
  accents ignored, spaces kept), and a folded group shows its smallest
  spelling.

Every join here is an equi-join on roster-sized, already aggregated inputs;
payments reach the hierarchy only as per-seller sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesboard.config import ReportConfig
from salesboard.functions.dates import in_days, ts_literal
from salesboard.functions.text import fold, fold_all, fold_trimmed
from salesboard.operators.attribution import SELLER_KEYS, is_manager_title
from salesboard.operators.periods import prior_bounds

MEASURES = ("amount", "converted_sales", "net_revenue", "today_amount", "est_bonus")
MANAGER_KEYS = ("code", "name", "title", "start_date", "director")


def agent_totals(lines: DataFrame, keys: tuple[str, ...] = (), measures=MEASURES, lines_col: str | None = None) -> DataFrame:
    """Sums of the measures per seller roster row (and ``keys``).

    Works on priced lines and on ``seller_sums`` alike; a sum over no
    non-NULL value is NULL.  With ``lines_col`` the number of priced lines is
    added (``seller_sums`` carries it as a column, priced lines count rows)."""
    aggs = [F.sum(m).alias(m) for m in measures]
    if lines_col:
        if lines_col in lines.columns:
            aggs.append(F.sum(lines_col).alias(lines_col))
        else:
            aggs.append(F.count(F.lit(1)).alias(lines_col))
    out = lines.groupBy(*keys, *SELLER_KEYS).agg(*aggs)
    casts = {
        "amount": "decimal(28,0)", "net_revenue": "decimal(28,0)", "today_amount": "decimal(28,0)",
        "converted_sales": "decimal(38,6)", "est_bonus": "decimal(38,6)",
    }
    return out.withColumns({m: F.col(m).cast(casts[m]) for m in measures if m in casts})


def roster_fill(roster: DataFrame, totals: DataFrame, measures=MEASURES) -> DataFrame:
    """Put agent totals on roster rows matching by trimmed, folded name and
    code.  Roster rows without sales keep NULL measures."""
    t = totals.select(
        fold_trimmed("name").alias("_name_key"), fold_trimmed("code").alias("_code_key"), *measures
    )
    r = roster.withColumns({"_rname_key": fold_trimmed("name"), "_rcode_key": fold_trimmed("code")})
    cond = (r["_rname_key"] == t["_name_key"]) & (r["_rcode_key"] == t["_code_key"])
    return r.join(t, cond, "left").drop("_name_key", "_code_key", "_rname_key", "_rcode_key")


def counted_agent(cfg: ReportConfig):
    """Roster rows that count towards headcount: counted status and title,
    compared folded without trimming."""
    return fold("status").isin(fold_all(cfg.headcount_statuses)) & fold("title").isin(fold_all(cfg.headcount_titles))


def manager_rows(staff: DataFrame, marker: str = "BDM") -> DataFrame:
    """Roster rows of managers with their start date, duplicates kept."""
    return staff.where(is_manager_title(marker)).select(
        "code", "name", "title", F.col("started_at").cast("date").alias("start_date"), "director",
    )


def team_counts(staff: DataFrame, cfg: ReportConfig, hire_window: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Per manager name as written on team members' rows: distinct counted
    agent codes, and those that started inside the hire window."""
    first, last = hire_window or cfg.hires
    counted = counted_agent(cfg)
    hired = counted & in_days(F.col("started_at"), first, last)
    return (
        staff.where(F.col("manager").isNotNull())
        .groupBy("manager")
        .agg(
            F.count_distinct(F.when(counted, F.col("code"))).alias("headcount"),
            F.count_distinct(F.when(hired, F.col("code"))).alias("new_hires"),
        )
    )


def headcount_by_manager(staff: DataFrame, cfg: ReportConfig,
                         hire_window: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Per manager (code, name) that somebody names exactly: counted agents
    and new hires in the window, both possibly 0."""
    managers = staff.where(is_manager_title(cfg.manager_marker)).select("code", "name").distinct()
    counts = team_counts(staff, cfg, hire_window)
    return managers.join(counts, managers["name"] == counts["manager"], "inner").select(
        "code", "name", "headcount", "new_hires"
    )


def active_agents(totals: DataFrame, marker: str = "BDM", keys: tuple[str, ...] = ()) -> DataFrame:
    """Distinct selling agents per folded manager name (and ``keys``).

    Sellers whose title is NULL or marks a manager are left out; status is
    ignored, so active agents can outnumber the headcount."""
    sellers = totals.where(F.col("title").isNotNull() & ~is_manager_title(marker))
    sellers = sellers.withColumn("manager_key", fold("manager")).where(F.col("manager_key").isNotNull())
    return sellers.groupBy(*keys, "manager_key").agg(
        F.min("manager").alias("manager"),
        F.count_distinct("code").alias("active_agents"),
    )


def prior_period_amounts(payments: DataFrame, staff: DataFrame, as_of: dt.date, level: str = "manager",
                         mode: str = "calendar") -> DataFrame:
    """Last month's and same-period-last-month raw amounts per folded
    manager or director name, over every channel.

    Payments are summed per seller phone before meeting the roster, so the
    roster join and the hierarchy grouping see one row per phone."""
    if level not in ("manager", "director"):
        raise ValueError("level must be 'manager' or 'director'")
    bounds = prior_bounds(as_of, mode)
    schema_cols = ["key", "name", "prev_month_amount", "same_period_amount"]
    if bounds is None:
        empty = staff.select(
            F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("name"),
            F.lit(None).cast("decimal(30,2)").alias("prev_month_amount"),
            F.lit(None).cast("decimal(30,2)").alias("same_period_amount"),
        )
        return empty.where(F.lit(False)).select(*schema_cols)
    first, last, same_end = bounds
    p = payments.where(in_days(F.col("paid_at"), first, last) & F.col("seller_phone").isNotNull())
    in_same = F.col("paid_at") < ts_literal(same_end + dt.timedelta(days=1))
    per_phone = p.groupBy("seller_phone").agg(
        F.sum("amount").alias("prev_month_amount"),
        F.sum(F.when(in_same, F.col("amount"))).alias("same_period_amount"),
    )
    s = staff.select("phone", level).where(F.col("phone").isNotNull())
    joined = per_phone.join(s, per_phone["seller_phone"] == s["phone"], "inner")
    joined = joined.withColumn("key", fold(level)).where(F.col("key").isNotNull())
    return joined.groupBy("key").agg(
        F.min(level).alias("name"),
        F.sum("prev_month_amount").cast("decimal(30,2)").alias("prev_month_amount"),
        F.sum("same_period_amount").cast("decimal(30,2)").alias("same_period_amount"),
    )


def prior_period_amounts_from(sales, staff: DataFrame, level: str = "manager") -> DataFrame:
    """``prior_period_amounts`` from the last-month sums of ``MonthSales``."""
    if level not in ("manager", "director"):
        raise ValueError("level must be 'manager' or 'director'")
    per_phone = sales.sums.where(F.col("prev_lines") > 0).groupBy("seller_phone").agg(
        F.sum("prev_month_amount").alias("prev_month_amount"),
        F.sum("same_period_amount").alias("same_period_amount"),
    )
    s = staff.select("phone", level).where(F.col("phone").isNotNull())
    joined = per_phone.join(s, per_phone["seller_phone"] == s["phone"], "inner")
    joined = joined.withColumn("key", fold(level)).where(F.col("key").isNotNull())
    return joined.groupBy("key").agg(
        F.min(level).alias("name"),
        F.sum("prev_month_amount").cast("decimal(30,2)").alias("prev_month_amount"),
        F.sum("same_period_amount").cast("decimal(30,2)").alias("same_period_amount"),
    )


def team_totals(managers: DataFrame, totals: DataFrame, keys: tuple[str, ...] = (),
                measures=MEASURES) -> DataFrame:
    """Sum agent totals per manager row matched by exact name.

    Repeated manager rows multiply the sums; a manager without sales keeps
    NULL measures except ``net_revenue``, which becomes 0."""
    t = totals.select(*keys, F.col("manager").alias("_team_manager"), *measures)
    cond = managers["name"] == t["_team_manager"]
    for k in keys:
        cond = cond & (managers[k] == t[k])
    joined = managers.join(t, cond, "left")
    for k in keys:
        joined = joined.drop(t[k])
    out = joined.groupBy(*keys, *MANAGER_KEYS).agg(*[F.sum(t[m]).alias(m) for m in measures])
    casts = {
        "amount": "decimal(28,0)", "net_revenue": "decimal(28,0)", "today_amount": "decimal(28,0)",
        "converted_sales": "decimal(38,6)", "est_bonus": "decimal(38,6)",
    }
    out = out.withColumns({m: F.col(m).cast(casts[m]) for m in measures})
    if "net_revenue" in measures:
        out = out.withColumn("net_revenue", F.coalesce("net_revenue", F.lit(0).cast("decimal(28,0)")))
    return out


def director_sales(totals: DataFrame, directors: tuple[str, ...] | None, sentinel: str = "0",
                   keys: tuple[str, ...] = ()) -> DataFrame:
    """Four measures summed per folded director of the *seller*; the
    director shows its smallest spelling."""
    if directors is None:
        listed = totals.where(F.col("director").isNotNull() & (F.col("director") != F.lit(sentinel)))
    else:
        listed = totals.where(fold("director").isin(fold_all(directors)))
    listed = listed.withColumn("director_key", fold("director"))
    return listed.groupBy(*keys, "director_key").agg(
        F.min("director").alias("director"),
        F.sum("amount").alias("amount"),
        F.sum("converted_sales").alias("converted_sales"),
        F.sum("net_revenue").alias("net_revenue"),
        F.sum("est_bonus").alias("est_bonus"),
    )


def director_counts(manager_figures: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Team counts summed per folded director of the *manager*."""
    m = manager_figures.withColumn("director_key", fold("director")).where(F.col("director_key").isNotNull())
    return m.groupBy(*keys, "director_key").agg(
        F.sum("new_hires").alias("new_hires"),
        F.sum("headcount").alias("headcount"),
        F.sum("active_agents").alias("active_agents"),
    )


"""The scheduled daily job: read the sources, build the four reports for one
day and write each as a labelled output.

Each report is written under ``{output}/{report}`` partitioned by ``as_of``
with dynamic partition overwrite: a rerun for the same day replaces exactly
that day's output and leaves other days alone, so a run stopped halfway is
simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesboard.config import ReportConfig
from salesboard.operators.pricing import MonthSales
from salesboard.plans import reports
from salesboard.sources.schemas import DIRECTOR_LABELS, LABELS
from salesboard.sources.sinks import labelled, write_report
from salesboard.sources.tables import Inputs

REPORTS = {
    "detail": (reports.detail_report, LABELS),
    "agent": (reports.agent_report, LABELS),
    "manager": (reports.manager_report, LABELS),
    "director": (reports.director_report, DIRECTOR_LABELS),
}


def run_daily_reports(spark: SparkSession, inputs: Inputs, cfg: ReportConfig, output: str,
                      fmt: str = "parquet", sales: MonthSales | None = None) -> DataFrame:
    """Write the four reports for ``cfg.as_of``; return per report the row
    count and amount total of what was written.

    ``sales`` (the month's per-phone sums) is shared by the agent, manager
    and director reports; pass it materialized to scan the feed once."""
    sales = sales or reports.report_month_sales(inputs, cfg)
    summaries = []
    for name, (build, labels) in REPORTS.items():
        path = f"{output}/{name}"
        # the day's own folder is replaced as a whole, also by a report without rows
        day, report = f"{path}/as_of={cfg.as_of.isoformat()}", build(inputs, cfg, sales)
        write_report(report, day, fmt, labels, mode="overwrite")
        written = spark.read.schema(labelled(report, labels).schema).option("header", "true").format(fmt).load(day)
        summaries.append(written.agg(
            F.lit(name).alias("report"),
            F.count(F.lit(1)).alias("row_count"),
            F.sum(F.col(f"`{labels['amount']}`")).cast("decimal(38,0)").alias("amount_sum"),
        ))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out

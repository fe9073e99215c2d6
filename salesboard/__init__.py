"""Daily sales reporting for insurance agencies, on Spark.

From a payments feed, a staff roster and a commission rate lookup, the
package attributes each sale to its seller, prices it (net revenue, bonus,
KPI credit) and rolls it up from agents to managers and directors with
headcount, hiring, activity, month-on-month figures and KPI scores.
"""

from salesboard.config import ReportConfig, Targets, TaxPreset, tax_preset
from salesboard.sources.tables import Inputs, load_inputs

__all__ = ["ReportConfig", "Targets", "TaxPreset", "tax_preset", "Inputs", "load_inputs"]

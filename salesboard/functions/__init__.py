"""Scalar column expressions: text keys, money, dates and KPI scores."""

"""Money expressions: whole amounts, tax removal and formatting.

Money stays decimal end to end.  Rounding is half away from zero (Spark's
``round`` on decimals), and divisors are decimal literals so that no double
sneaks into a monetary value.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesboard.config import CIVIL_LIABILITY, PRODUCT_LIABILITY, TaxPreset, tax_preset
from salesboard.functions.text import fold_text

WHOLE = "decimal(18,0)"


def whole_amount(col: Column | str) -> Column:
    """Round a paid amount to whole units, half away from zero.

    Values beyond 18 digits become NULL instead of failing the job."""
    if isinstance(col, str):
        col = F.col(col)
    return F.round(col, 0).try_cast(WHOLE)


def tax_divisor(product_key: Column, preset: str | TaxPreset) -> Column:
    """Divisor that removes tax from an amount, by the first matching rule.

    ``product_key`` must already be folded.  Returns a decimal literal column;
    products matching no rule (NULL included) get 1."""
    preset = tax_preset(preset)
    motor_text = fold_text(preset.motor_text)
    if preset.motor_match == "endswith":
        motor = product_key.endswith(motor_text)
    elif preset.motor_match == "contains":
        motor = product_key.contains(motor_text)
    else:
        raise ValueError(f"unknown motor rule match {preset.motor_match!r}")
    vat = Decimal(preset.vat_divisor)
    liability = Decimal(preset.liability_divisor)
    return (
        F.when(product_key.contains(fold_text(CIVIL_LIABILITY)) | motor, F.lit(vat).cast("decimal(3,2)"))
        .when(product_key == F.lit(fold_text(PRODUCT_LIABILITY)), F.lit(liability).cast("decimal(3,2)"))
        .otherwise(F.lit(Decimal("1")).cast("decimal(3,2)"))
    )


def net_revenue(amount: Column, product_key: Column, preset: str | TaxPreset) -> Column:
    """Revenue before tax of one whole amount, rounded half away from zero."""
    divisor = tax_divisor(product_key, preset)
    return F.round(amount / divisor, 0).try_cast(WHOLE)


def format_amount(col: Column | str, separator: str = ",") -> Column:
    """Whole number with thousands separators, for exported reports."""
    if isinstance(col, str):
        col = F.col(col)
    text = F.format_number(F.round(col, 0), 0)
    return text if separator == "," else F.translate(text, ",", separator)

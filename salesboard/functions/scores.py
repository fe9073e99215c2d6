"""KPI score expressions.

Two scoring schemes exist.  Managers get an *additive* score whose sales part
is not capped, so the total can exceed 1.  Directors get a *capped* score where
every part is capped at its weight and the total at 1.  Scores are doubles;
NULL inputs propagate except where a scheme says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesboard.config import ScoreWeights, Targets


def _dbl(col: Column | str) -> Column:
    if isinstance(col, str):
        col = F.col(col)
    return col.cast("double")


def activity_share(active: Column, headcount: Column) -> Column:
    """Active agents per counted agent; NULL when the headcount is 0."""
    return F.try_divide(_dbl(active), F.nullif(_dbl(headcount), F.lit(0.0)))


def sales_score(converted: Column, targets: Targets, w: ScoreWeights = ScoreWeights()) -> Column:
    """Weighted sales against target, uncapped."""
    return F.lit(w.sales) * _dbl(converted) / F.lit(float(targets.sales))


def recruit_score(new_hires: Column, targets: Targets, w: ScoreWeights = ScoreWeights()) -> Column:
    """Weighted hires against target, capped at the weight."""
    return part(new_hires, targets.hires, w.hires)


def activity_score(active: Column, headcount: Column, targets: Targets, w: ScoreWeights = ScoreWeights()) -> Column:
    """Full weight when enough agents sold, by count or by share of headcount;
    otherwise a small partial score proportional to the share."""
    share = activity_share(active, headcount)
    return F.when(
        (active >= F.lit(targets.active)) | (share >= F.lit(w.share_threshold)), F.lit(w.activity)
    ).otherwise(F.lit(w.share_factor) * share)


def additive_score(*scores: Column) -> Column:
    """Sum of the parts with NULL counted as 0."""
    total = F.lit(0.0)
    for s in scores:
        total = total + F.coalesce(s, F.lit(0.0))
    return total


def part(x: Column, target: int | float, weight: float) -> Column:
    """``weight`` when ``x`` reaches ``target``, else the proportional share;
    NULL when ``x`` is NULL."""
    return F.when(x >= F.lit(target), F.lit(weight)).otherwise(_dbl(x) * F.lit(weight) / F.lit(float(target)))


def cap(x: Column, limit: float = 1.0) -> Column:
    """``LEAST(x, limit)`` that keeps NULL (``F.least`` would skip it)."""
    return F.when(x > F.lit(limit), F.lit(limit)).otherwise(x)


def capped_score(new_hires: Column, active: Column, converted: Column, targets: Targets,
                 w: ScoreWeights = ScoreWeights(), digits: int | None = None) -> Column:
    """Capped total of the three parts; NULL when any part is NULL."""
    total = (
        part(new_hires, targets.hires, w.hires)
        + part(active, targets.active, w.activity)
        + part(converted, targets.sales, w.sales)
    )
    out = cap(total, 1.0)
    return F.round(out, digits) if digits is not None else out


def sales_attainment(converted: Column, target: int, digits: int = 2) -> Column:
    """Unweighted sales against target, rounded half away from zero."""
    return F.round(_dbl(converted) / F.lit(float(target)), digits)

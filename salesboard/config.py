"""Business parameters of the sales reports.

Every literal the reports depend on lives here, so a report is a pure function
of its inputs and one ``ReportConfig``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# Net revenue removes tax with the first matching product rule.  Products are
# compared after ``fold`` (lower case, accents removed).  The phrases are the
# Vietnamese product names as insurers print them:
#   civil liability       -> divisor 1.1
#   product liability     -> divisor 1.05
#   the motor damage rule -> divisor 1.1; each report level words it differently
CIVIL_LIABILITY = "Trách nhiệm Dân sự"
PRODUCT_LIABILITY = "Trách nhiệm sản phẩm"
MOTOR_DAMAGE = "vật chất xe Ô tô"
MOTOR_CODE = "BHVCOTO"


@dataclass(frozen=True)
class TaxPreset:
    """How one report level recognises taxed products.

    ``motor_match`` is ``"endswith"`` or ``"contains"`` and applies to
    ``motor_text``; both civil liability (contains) and the motor rule divide
    by ``vat_divisor``, product liability (equals) by ``liability_divisor``.
    """

    name: str
    motor_text: str
    motor_match: str
    vat_divisor: str = "1.1"
    liability_divisor: str = "1.05"


TAX_PRESETS: dict[str, TaxPreset] = {
    "agent": TaxPreset("agent", MOTOR_DAMAGE, "endswith"),
    "manager": TaxPreset("manager", MOTOR_CODE, "contains"),
    "director": TaxPreset("director", MOTOR_CODE, "endswith"),
}


def tax_preset(preset: str | TaxPreset) -> TaxPreset:
    if isinstance(preset, TaxPreset):
        return preset
    try:
        return TAX_PRESETS[preset]
    except KeyError:
        raise ValueError(f"unknown tax preset {preset!r}; use one of {sorted(TAX_PRESETS)}") from None


@dataclass(frozen=True)
class Targets:
    """KPI targets of one hierarchy level."""

    hires: int
    active: int
    sales: int


MANAGER_TARGETS = Targets(hires=10, active=20, sales=165_000_000)
DIRECTOR_TARGETS = Targets(hires=50, active=100, sales=825_000_000)


@dataclass(frozen=True)
class ScoreWeights:
    """Weights of the three KPI parts and the activity share rule."""

    sales: float = 0.6
    hires: float = 0.2
    activity: float = 0.2
    share_threshold: float = 0.2
    share_factor: float = 0.1


@dataclass(frozen=True)
class ReportConfig:
    """Parameters shared by the four reports.

    ``as_of`` is the reporting day; "this month" is its calendar month and
    includes days after it.  ``hire_window`` defaults to that month.
    ``directors=None`` means no director filter.  ``prev_month`` is
    ``"calendar"`` (January compares with December) or ``"same_year"``
    (January compares with nothing).
    """

    as_of: dt.date
    channel: str = "Core Agency"
    roster_titles: tuple[str, ...] = ("DSA", "Agency", "BDM_DV")
    headcount_titles: tuple[str, ...] = ("DSA", "Agency")
    headcount_statuses: tuple[str, ...] = ("A", "P")
    manager_marker: str = "BDM"
    directors: tuple[str, ...] | None = None
    no_director: str = "0"
    hire_window: tuple[dt.date, dt.date] | None = None
    prev_month: str = "calendar"
    tax_rules: TaxPreset | None = None
    manager_targets: Targets = MANAGER_TARGETS
    director_targets: Targets = DIRECTOR_TARGETS
    weights: ScoreWeights = field(default_factory=ScoreWeights)

    def __post_init__(self):
        if isinstance(self.as_of, dt.datetime):
            object.__setattr__(self, "as_of", self.as_of.date())
        if isinstance(self.as_of, str):
            object.__setattr__(self, "as_of", dt.date.fromisoformat(self.as_of))
        if self.prev_month not in ("calendar", "same_year"):
            raise ValueError("prev_month must be 'calendar' or 'same_year'")
        if self.directors is not None:
            object.__setattr__(self, "directors", tuple(self.directors))

    @property
    def month_start(self) -> dt.date:
        return self.as_of.replace(day=1)

    @property
    def hires(self) -> tuple[dt.date, dt.date]:
        if self.hire_window is not None:
            return self.hire_window
        return month_window(self.as_of)

    def preset(self, default: str) -> TaxPreset:
        return self.tax_rules if self.tax_rules is not None else tax_preset(default)

    def with_(self, **changes) -> "ReportConfig":
        return replace(self, **changes)


def month_window(day: dt.date) -> tuple[dt.date, dt.date]:
    """First and last day of ``day``'s calendar month."""
    first = day.replace(day=1)
    return first, add_months(first, 1) - dt.timedelta(days=1)


def add_months(day: dt.date, months: int) -> dt.date:
    """Shift by whole months, clamping to the last day of the target month."""
    index = day.year * 12 + day.month - 1 + months
    year, month = divmod(index, 12)
    month += 1
    last = (dt.date(year + month // 12, month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last))

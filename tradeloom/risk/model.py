"""Rule-based model of don't-know (DK) risk: the risk that the counterparty won't recognise an allocation.

    dk_risk = value_risk * ctpty_risk * product_risk * due_date_risk

An unlisted product or a missing value has factor 0, which gives the lowest score, not the highest.
The rules are SQL expressions, so DataFrames, streams and the published views share the same scoring logic.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from tradeloom.functions.text import sql_literal

# (inclusive upper bound, value factor) pairs for price * amount. TOP_VALUE_RISK applies above the last bound.
VALUE_BANDS = (
    (1e2, 1.0),
    (1e3, 1.2),
    (1e4, 1.5),
    (1e5, 2.0),
    (1e6, 3.0),
    (1e7, 4.0),
    (1e8, 5.0),
    (1e9, 6.0),
)
TOP_VALUE_RISK = 7.0

# Product factor for each base product.
PRODUCT_WEIGHTS = {
    "Spot": 1.0,
    "Single Name": 1.1,
    "Index Tranche": 1.2,
    "Index": 1.3,
    "Total Return Swap": 1.4,
    "Total Return Swap Index": 1.5,
    "Swaptions": 1.6,
    "Exotic": 1.7,
    "IR Swap": 1.8,
    "FRA": 1.9,
    "CapFloor": 2.0,
    "Cross Currency": 2.1,
    "Option": 2.2,
    "Forward": 2.3,
    "Metals": 2.4,
    "Energy": 2.5,
    "Agricultural": 2.6,
    "Environmental": 2.7,
    "Freight": 2.8,
    "Multi Commodity Exotic": 2.9,
    "NDF": 3.1,
    "NDO": 3.2,
    "Vanilla Option": 3.3,
    "Simple Exotic": 3.4,
    "Complex Exotic": 3.5,
    "Swap": 3.6,
    "Portfolio Swap": 3.7,
    "Contract For Difference": 3.8,
    "Other": 3.9,
}

# Due-date factors for settlements that are overdue, due soon (keyed by calendar days left), or later or unknown.
OVERDUE_RISK = 6
DUE_SOON_RISK = {0: 5, 1: 4, 2: 3, 3: 3}
NOT_DUE_RISK = 1

# Counterparty factor for funds missing from the entity master; all other funds have factor 1.
UNKNOWN_COUNTERPARTY_RISK = 2

# Upper bound of the rescaled score; the lower bound is 0.
SCALE = 20

FACTORS = ("value_risk", "ctpty_risk", "product_risk", "due_date_risk")

# The score in integer hundredths, so sums and comparisons are exact regardless of row order.
POINTS = "bigint(rint(value_risk * product_risk * 100)) * ctpty_risk * due_date_risk"

# The min-max scaled score; null if `min_dk_risk` equals `max_dk_risk`.
RESCALED = f"try_divide(dk_risk - min_dk_risk, max_dk_risk - min_dk_risk) * {SCALE}"


@dataclass(frozen=True)
class RiskModel:
    """Configurable scoring rules, with methods that build the SQL expression for each factor.

    Value and product weights have at most one decimal place; all other weights are integers. Score statistics use
    the sample standard deviation unless `population` is set.
    """

    value_bands: Sequence[tuple[float, float]] = VALUE_BANDS
    top_value_risk: float = TOP_VALUE_RISK
    product_weights: Mapping[str, float] = field(default_factory=PRODUCT_WEIGHTS.copy)
    overdue_risk: int = OVERDUE_RISK
    due_soon_risk: Mapping[int, int] = field(default_factory=DUE_SOON_RISK.copy)
    not_due_risk: int = NOT_DUE_RISK
    unknown_counterparty_risk: int = UNKNOWN_COUNTERPARTY_RISK
    population: bool = False

    def __post_init__(self) -> None:
        for weight in (
            *dict(self.value_bands).values(),
            self.top_value_risk,
            *self.product_weights.values(),
        ):
            if weight != round(weight, 1) or weight < 0:
                raise ValueError(
                    f"a weight must not be negative or have more than one decimal: {weight}"
                )
        for weight in (*self.due_date_risks, self.unknown_counterparty_risk):
            if not isinstance(weight, int) or weight < 1:
                raise ValueError(
                    f"a due-date or counterparty weight must be a positive whole number: {weight}"
                )

    def changed(self, **rules: Any) -> "RiskModel":
        """Return a copy with the given rules overridden. Unspecified products and days keep their weights."""
        products = {**self.product_weights, **rules.pop("product_weights", {})}
        due_soon = {
            **self.due_soon_risk,
            **{
                int(days): risk for days, risk in rules.pop("due_soon_risk", {}).items()
            },
        }
        return replace(self, product_weights=products, due_soon_risk=due_soon, **rules)

    @property
    def due_date_risks(self) -> list[int]:
        return sorted(
            {self.not_due_risk, self.overdue_risk, *self.due_soon_risk.values()}
        )

    def value_risk(self, value: str = "price * amount") -> str:
        bands = " ".join(
            f"WHEN {value} <= {bound}D THEN {weight}D"
            for bound, weight in sorted(self.value_bands)
        )
        return (
            f"CASE WHEN {value} IS NULL THEN 0D {bands} ELSE {self.top_value_risk}D END"
        )

    def product_risk(self, product_col: str = "base_product") -> str:
        weights = " ".join(
            f"WHEN {sql_literal(name)} THEN {weight}D"
            for name, weight in self.product_weights.items()
        )
        return f"CASE {product_col} {weights} ELSE 0D END"

    def counterparty_risk(self, entered_col: str = "gmei_entered") -> str:
        return f"if({entered_col} IS NULL, {self.unknown_counterparty_risk}, 1)"

    def due_date_risk(self, as_of: str, settlement_col: str = "settlement_date") -> str:
        due_soon = " ".join(
            f"WHEN {days_left} THEN {risk}"
            for days_left, risk in self.due_soon_risk.items()
        )
        days_left = f"datediff(date({settlement_col}), {as_of})"
        return f"if({days_left} < 0, {self.overdue_risk}, CASE {days_left} {due_soon} ELSE {self.not_due_risk} END)"

    def allocation_factors(self, as_of: str) -> list[str]:
        """Return SQL expressions for the three factors that need only allocation columns."""
        return [
            f"{self.value_risk()} AS value_risk",
            f"{self.counterparty_risk()} AS ctpty_risk",
            f"{self.due_date_risk(as_of)} AS due_date_risk",
        ]


STANDARD_MODEL = RiskModel()

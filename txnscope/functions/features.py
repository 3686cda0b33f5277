"""Per-row fraud feature expressions.

Constants that define the features (they must stay as they are for scores to
be comparable with earlier runs):

- amount bands: below 10 is ``micro``, below 100 ``small``, below 1000
  ``medium``, anything else ``large`` (a null amount falls through to ``large``);
- night is a stored hour of 22 or later, or 6 or earlier (nine hours);
  weekend is a stored weekday of 5 or 6 (Saturday, Sunday; Monday = 0);
- time risk weights: 0.4 for night, 0.2 for weekend;
- fraud risk weights: 0.3 relative spend, 0.4 merchant fraud rate, 0.3 time risk;
- 0.001 is added to the card holder's mean spend before dividing by it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_BAND_EDGES = [(10, "micro"), (100, "small"), (1000, "medium")]
AMOUNT_BAND_TOP = "large"
NIGHT_FROM_HOUR = 22
NIGHT_UNTIL_HOUR = 6
WEEKEND_FROM_DAY = 5
NIGHT_WEIGHT = Decimal("0.4")
WEEKEND_WEIGHT = Decimal("0.2")
SPEND_WEIGHT = 0.3
MERCHANT_WEIGHT = 0.4
TIME_WEIGHT = 0.3
AVG_SPEND_EPSILON = 0.001


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount_log(amount) -> Column:
    """ln(1 + amount); null when amount is null or at most -1."""
    amount = _col(amount)
    return F.when(amount > -1, F.log1p(amount))


def amount_bin(amount) -> Column:
    amount = _col(amount)
    expr = None
    for edge, label in AMOUNT_BAND_EDGES:
        expr = F.when(amount < edge, label) if expr is None else expr.when(amount < edge, label)
    return expr.otherwise(AMOUNT_BAND_TOP)


def is_weekend(day_of_week) -> Column:
    """1 when the stored weekday is Saturday or Sunday, else 0 (null counts as 0)."""
    return F.when(_col(day_of_week) >= WEEKEND_FROM_DAY, 1).otherwise(0).cast("int")


def is_night(hour_of_day) -> Column:
    """1 when the stored hour is 22..23 or 0..6, else 0 (null counts as 0)."""
    h = _col(hour_of_day)
    return F.when((h >= NIGHT_FROM_HOUR) | (h <= NIGHT_UNTIL_HOUR), 1).otherwise(0).cast("int")


def time_risk_score(night, weekend) -> Column:
    """0.4 * night + 0.2 * weekend, computed in decimal so the values are exactly 0, 0.2, 0.4, 0.6."""
    return (
        F.lit(NIGHT_WEIGHT) * _col(night).cast("decimal(2,0)") + F.lit(WEEKEND_WEIGHT) * _col(weekend).cast("decimal(2,0)")
    ).cast("double")


def spend_vs_avg(amount, user_avg) -> Column:
    """amount / (user mean + 0.001); null when either is null or the denominator is 0."""
    return F.try_divide(_col(amount), _col(user_avg) + F.lit(AVG_SPEND_EPSILON))


def fraud_risk_score(spend_ratio, merchant_rate, time_risk) -> Column:
    """Weighted sum, added left to right; null when any term is null. Unbounded, not a probability."""
    return (
        F.lit(SPEND_WEIGHT) * _col(spend_ratio)
        + F.lit(MERCHANT_WEIGHT) * _col(merchant_rate)
        + F.lit(TIME_WEIGHT) * _col(time_risk)
    )

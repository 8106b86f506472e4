"""Business rules as Column expressions.

Each rule has exactly one definition, used by the facts, the summaries and
the tests, so the rules cannot drift apart from the tables that apply them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity that makes an adverse event serious (case-sensitive).
SERIOUS_SEVERITY = "SAE"
# Deliveries that take at most this many days count as on time.
ON_TIME_MAX_DAYS = 5


def _col(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def days_to_release(manufacture_date: Column | str, qc_release_date: Column | str) -> Column:
    """Days from manufacture to QC release; NULL when either date is missing."""
    return F.datediff(_col(qc_release_date), _col(manufacture_date))


def transit_days(ship_date: Column | str, received_date: Column | str) -> Column:
    """Days from shipping to receipt: 0 on the same day, negative if received first."""
    return F.datediff(_col(received_date), _col(ship_date))


def is_below_reorder(on_hand_qty: Column | str, reorder_point: Column | str) -> Column:
    """Stock strictly below its reorder point (equal is not below)."""
    return _col(on_hand_qty) < _col(reorder_point)


def is_serious_event(severity: Column | str) -> Column:
    """Only severity ``SAE`` is serious; ``Severe`` is not."""
    return _col(severity) == F.lit(SERIOUS_SEVERITY)


def is_on_time(transit: Column | str) -> Column:
    """Delivered within five days; negative transit counts, NULL does not."""
    return _col(transit) <= F.lit(ON_TIME_MAX_DAYS)


def safe_rate_pct(numerator: Column | str, denominator: Column | str, decimals: int = 2) -> Column:
    """Percentage rounded half up, 0.0 for a zero denominator.

    Computed as ``numerator / denominator * 100`` in double precision in that
    order, then rounded on the shortest decimal text of the double, so 23 of
    160 gives 14.37 and 1 of 16 at one decimal gives 6.3.
    """
    num = _col(numerator).cast("double")
    den = _col(denominator).cast("double")
    return (F.when(den == F.lit(0.0), F.lit(0.0))
            .otherwise(F.round(num / den * F.lit(100.0), decimals)))


def release_rate_pct(batches_released: Column | str, batches_total: Column | str) -> Column:
    """Release rate in percent with one decimal."""
    return safe_rate_pct(batches_released, batches_total, 1)


def sae_rate_pct(sae_total: Column | str, events_total: Column | str) -> Column:
    """SAE rate in percent with two decimals."""
    return safe_rate_pct(sae_total, events_total, 2)


def excursion_rate_pct(excursions_total: Column | str, shipments_total: Column | str) -> Column:
    """Temperature excursion rate in percent with two decimals."""
    return safe_rate_pct(excursions_total, shipments_total, 2)


def fraction(numerator: Column | str, denominator: Column | str) -> Column:
    """Unrounded share for measures; NULL when the denominator is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))

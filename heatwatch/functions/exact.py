"""Exact, order-independent arithmetic for temperatures.

Readings are 32-bit floats that were sent with two decimals. Aggregates use the exact
two-decimal value (``cents``, an integer number of hundredths), so sums do not depend on
row order or partitioning, and results are rounded half up (away from zero) once, at the
end, in integer arithmetic. NaN and infinities have no two-decimal value and are left out.

A faulty sensor may send any finite FLOAT, up to 3.4e38. What a reading has in whole blocks
of 2**28 degrees is therefore summed apart from the hundredths that remain, so neither sum
overflows: a group can hold some 70 million readings of the largest FLOAT, and billions of
ordinary ones. Ordinary readings have no blocks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 80.0

_POS_INF = float("inf")
_BLOCK = 2**28
#: From here on, a DOUBLE has no decimals.
_WHOLE = 1e17


def as_float(value: float) -> Column:
    """A literal compared the way stored readings are: as a 32-bit float."""
    return F.lit(float(value)).cast("float")


def is_alert(temperature: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Strictly above the threshold as FLOAT. NaN counts as above; NULL never alerts."""
    return temperature > as_float(threshold)


def is_finite(temperature: Column) -> Column:
    return ~F.isnan(temperature) & (F.abs(temperature) != as_float(_POS_INF))


def finite(temperature: Column) -> Column:
    """The reading, or NULL for NaN and infinities."""
    return F.when(is_finite(temperature), temperature)


def _above_blocks(temperature: Column) -> Column:
    return temperature.cast("double") % F.lit(float(_BLOCK))


def _cents(temperature: Column) -> Column:
    """Hundredths of a degree without whole blocks, as BIGINT; NULL if not finite."""
    small = F.when(F.abs(temperature) < F.lit(float(_BLOCK)), temperature.cast("decimal(18,2)"))
    rest = small.when(is_finite(temperature), _above_blocks(temperature).cast("decimal(18,2)"))
    return (rest * F.lit(100)).cast("bigint")


def _blocks(temperature: Column) -> Column:
    """Whole blocks of a reading; NULL for readings without any and those not finite."""
    large = is_finite(temperature) & (F.abs(temperature) >= F.lit(float(_BLOCK)))
    return F.when(large, ((temperature.cast("double") - _above_blocks(temperature)) / F.lit(float(_BLOCK))).cast("decimal(31,0)"))


def mean_parts(temperature: Column) -> dict[str, Column]:
    """Aggregates from which ``mean_of_parts`` derives the mean, by column name.

    They can be added up over groups, and subtracted, before the mean is taken.
    """
    cents = _cents(temperature)
    return {"_cents": F.sum(cents), "_blocks": F.coalesce(F.sum(_blocks(temperature)), F.lit(0)), "_finite": F.count(cents)}


def mean_terms(temperature: Column) -> dict[str, Column]:
    """What one reading adds to each of the ``mean_parts``."""
    cents = _cents(temperature)
    return {
        "_cents": F.coalesce(cents, F.lit(0)),
        "_blocks": F.coalesce(_blocks(temperature), F.lit(0)),
        "_finite": cents.isNotNull().cast("bigint"),
    }


MEAN_PARTS = ("_cents", "_blocks", "_finite")


def named(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def added_parts() -> list[Column]:
    """Aggregates that add up the parts of several groups."""
    return [F.sum(part).alias(part) for part in MEAN_PARTS]


def mean_of_parts() -> Column:
    """The mean, rounded half up to one decimal, from columns named as in ``MEAN_PARTS``."""
    return mean_1dp(*(F.col(part) for part in ("_cents", "_finite", "_blocks")))


def mean_temperature(temperature: Column) -> Column:
    """Aggregate: the mean of finite readings, rounded half up to one decimal."""
    parts = mean_parts(temperature)
    return mean_1dp(parts["_cents"], parts["_finite"], parts["_blocks"])


def _half_up_div(numerator: Column, denominator: Column) -> Column:
    """Integer ``numerator / denominator`` rounded half up; denominator > 0."""
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    whole = F.call_function("div", F.abs(n) * F.lit(2) + d, d * F.lit(2))
    return F.when(n < 0, -whole).otherwise(whole)


def ratio_half_up(numerator: Column, denominator: Column, scale: int) -> Column:
    """``numerator / denominator`` (integers) rounded half up to ``scale`` decimals.

    NULL when the denominator is NULL or zero.
    """
    scaled = _half_up_div(numerator.cast("decimal(38,0)") * F.lit(10**scale), denominator)
    return F.when(denominator > 0, scaled.cast("double") / F.lit(float(10**scale)))


def mean_1dp(sum_cents: Column, count: Column, sum_blocks: Column | None = None) -> Column:
    """Mean of exact two-decimal values from their cent sum and count, to one decimal."""
    hundred = count.cast("decimal(38,0)") * F.lit(100)
    if sum_blocks is None:
        return ratio_half_up(sum_cents, hundred, 1)
    cents = sum_cents.cast("decimal(38,0)")
    exact = F.when(sum_blocks == 0, cents).otherwise(cents + sum_blocks * F.lit(100 * _BLOCK))
    huge = (sum_blocks.cast("double") * F.lit(float(_BLOCK)) + sum_cents / F.lit(100.0)) / F.nullif(count, F.lit(0))
    return F.when(F.abs(huge) >= F.lit(_WHOLE), huge).otherwise(ratio_half_up(exact, hundred, 1))


def percent_2dp(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half up to two decimals."""
    return ratio_half_up(part.cast("decimal(38,0)") * F.lit(100), whole, 2)


def rounded(value: Column, places: int, exact_places: int = 2) -> Column:
    """A value rounded half up to ``places`` decimals, as DOUBLE.

    The value is first taken as its exact decimal with ``exact_places`` decimals (two
    for readings), so a reading sent as 72.35, stored as the float 72.3499985, rounds
    to 72.4. NaN and infinities give NULL. Values from 2**53 on are whole and stay.
    """
    exact = F.when(F.abs(value) < F.lit(float(2**53)), value.cast(f"decimal(38,{exact_places})"))
    return F.coalesce(F.round(exact, places).cast("double"), finite(value).cast("double"))

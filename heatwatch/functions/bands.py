"""Dashboard colour scales. Each step's value is an inclusive lower bound."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from heatwatch.functions.exact import as_float

# Temperature curve: green below 75, orange from 75, red from 80.
CURVE_STEPS = ((80.0, "red"), (75.0, "orange"))
# Machine gauge: green below 70, orange from 70, red from 80.
GAUGE_STEPS = ((80.0, "red"), (70.0, "orange"))
# Alert-count stat: green below 5, yellow from 5, red from 10.
ALERT_STEPS = ((10, "red"), (5, "yellow"))


def band(value: Column, steps=CURVE_STEPS, base: str = "green", as_float_compare: bool = True) -> Column:
    """Colour of ``value`` on a scale; NULL stays NULL. NaN sorts above every number."""
    expr = None
    for bound, colour in steps:
        limit = as_float(bound) if as_float_compare else F.lit(bound)
        cond = value >= limit
        expr = F.when(cond, F.lit(colour)) if expr is None else expr.when(cond, F.lit(colour))
    return expr.when(value.isNotNull(), F.lit(base))

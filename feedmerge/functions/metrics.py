"""Derived catalogue metrics: worldwide gross, total cost and ROI.

* worldwide gross = domestic + international; NULL when either is NULL or the
  sum overflows 64 bits.
* total cost = production budget + marketing spend, a missing part counting as
  zero (so a partial cost still yields an ROI); NULL on overflow.
* ROI = (worldwide gross - cost) / cost, computed exactly and rounded half
  away from zero to four places; NULL when the gross is NULL or the cost is
  not positive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROI_PLACES = 4


def worldwide_gross(domestic: str | Column = "domestic_gross_usd",
                    international: str | Column = "international_gross_usd") -> Column:
    d = F.col(domestic) if isinstance(domestic, str) else domestic
    i = F.col(international) if isinstance(international, str) else international
    return F.try_add(d, i)


def total_cost(budget: str | Column = "production_budget_usd",
               marketing: str | Column = "marketing_spend_usd") -> Column:
    b = F.col(budget) if isinstance(budget, str) else budget
    m = F.col(marketing) if isinstance(marketing, str) else marketing
    return F.try_add(F.coalesce(b, F.lit(0).cast("long")), F.coalesce(m, F.lit(0).cast("long")))


def roi(gross: str | Column = "worldwide_gross_usd", cost: Column | None = None) -> Column:
    """Exact ROI rounded half away from zero to :data:`ROI_PLACES` places.

    With ``r = gross - cost`` and ``c = cost > 0`` the rounded value in units of
    1e-4 is ``sign(r) * floor((|r| * 2e4 + c) / 2c)``.  The arithmetic runs on
    38-digit decimals, where it is exact for every pair of 64-bit inputs, so
    no binary floating point rounding can move a tie.  Only the final scaled
    integer is turned into a double.
    """
    g = F.col(gross) if isinstance(gross, str) else gross
    c = total_cost() if cost is None else cost
    scale = 10 ** ROI_PLACES
    dec_c = c.cast("decimal(20,0)")
    diff = g.cast("decimal(20,0)") - dec_c
    numerator = F.abs(diff) * F.lit(2 * scale).cast("decimal(5,0)") + dec_c
    denominator = dec_c * F.lit(2).cast("decimal(1,0)")
    # floor(n / d) for positive n, d without a rounded division: (n - n % d) / d is exact.
    units = ((numerator - numerator % denominator) / denominator).cast("decimal(38,0)")
    signed = F.when(diff < 0, -units).otherwise(units)
    value = signed.cast("double") / F.lit(float(scale))
    return F.when((c > 0) & g.isNotNull(), value)


def add_derived_metrics(df: DataFrame) -> DataFrame:
    """Append ``worldwide_gross_usd`` and then ``roi``, which depends on it."""
    with_gross = df.withColumn("worldwide_gross_usd", worldwide_gross())
    return with_gross.withColumn("roi", roi("worldwide_gross_usd"))

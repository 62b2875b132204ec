"""Order-independent sums and means of doubles.

A double sum depends on the order rows meet, which varies with
partitioning. Summing the values as decimals is exact for inputs with up to
``SCALE`` decimals, so results do not change with the plan; the total is
converted back to double once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.window import WindowSpec
from pyspark.sql import functions as F

SCALE = 10
DECIMAL = f"decimal(38,{SCALE})"


def exact_sum(c: Column | str) -> Column:
    """Sum of a double column as a double, computed exactly in decimal.

    NULLs are skipped; NULL only when every value is NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast(DECIMAL)).cast("double")


def exact_mean_rounded(c: Column | str, places: int, window: WindowSpec | None = None) -> Column:
    """Mean of the non-NULL values, exact in decimal, rounded half away from
    zero to ``places`` decimals and returned as double; over ``window`` when
    given (a moving mean), else as a group aggregate."""
    col = F.col(c) if isinstance(c, str) else c
    mean = F.avg(col.cast(DECIMAL))
    if window is not None:
        mean = mean.over(window)
    return F.round(mean, places).cast("double")

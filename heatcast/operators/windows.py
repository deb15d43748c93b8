"""Row-based window operators per series: lags, leads, rolling statistics,
differences, gap filling and a dense time index.

Every function partitions by ``keys`` and orders by ``time_col``; expressions
sharing that specification are planned into one Window node over one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from heatcast.functions.numeric import round_half_even

LOAD_LAGS = (1, 2, 24, 48, 168)
TEMPERATURE_LAGS = (1, 2, 3, 6, 12, 24, 48, 168)


def series_window(keys: list[str], time_col: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(time_col)


def lag_columns(col: str, lags, w: WindowSpec, name: str) -> dict[str, Column]:
    """``name.format(k=k)`` -> ``col`` k rows earlier; NULL for the first k rows."""
    return {name.format(k=k): F.lag(col, k).over(w) for k in lags}


def rolling_mean(col: str, n: int, w: WindowSpec) -> Column:
    """Trailing mean over the current row and up to ``n - 1`` earlier rows."""
    return F.avg(col).over(w.rowsBetween(1 - n, 0))


def rolling_std(col: str, n: int, w: WindowSpec) -> Column:
    """Trailing sample standard deviation; NULL on a single row."""
    return F.stddev_samp(col).over(w.rowsBetween(1 - n, 0))


def difference(col: str, k: int, w: WindowSpec) -> Column:
    """``x(t) - x(t - k rows)``."""
    return F.col(col) - F.lag(col, k).over(w)


def add_lags(df: DataFrame, keys: list[str], time_col: str, col: str, lags=LOAD_LAGS,
             name: str = "lag_{k}") -> DataFrame:
    return df.withColumns(lag_columns(col, lags, series_window(keys, time_col), name))


def add_rolling_stats(df: DataFrame, keys: list[str], time_col: str, col: str, n: int = 24,
                      mean_name: str = "roll_mean", std_name: str = "roll_std", decimals: int | None = 2) -> DataFrame:
    w = series_window(keys, time_col)
    mean, std = rolling_mean(col, n, w), rolling_std(col, n, w)
    if decimals is not None:
        mean, std = round_half_even(mean, decimals), round_half_even(std, decimals)
    return df.withColumns({mean_name: mean, std_name: std})


def fill_columns(cols: list[str], w: WindowSpec) -> dict[str, Column]:
    """Forward fill, then back-fill leading gaps, as expressions over one ordering.

    The running ``last(ignorenulls)`` carries values forward; what stays NULL
    is only the leading gap, which takes the series' first non-null value
    from a whole-partition frame (evaluated once per partition, O(n)).
    """
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return {c: F.coalesce(F.last(c, True).over(running), F.first(c, True).over(whole)) for c in cols}


def fill_leading(cols: list[str], w: WindowSpec) -> dict[str, Column]:
    """:func:`fill_columns` for columns whose only gap is at the start of the series."""
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return {c: F.coalesce(F.col(c), F.first(c, True).over(whole)) for c in cols}


def fill_forward_backward(df: DataFrame, keys: list[str], time_col: str, cols: list[str] | None = None) -> DataFrame:
    """Fill NULLs per series; an all-NULL column of a series stays NULL. Idempotent."""
    targets = cols if cols is not None else [c for c in df.columns if c not in set(keys) | {time_col}]
    return df.withColumns(fill_columns(targets, series_window(keys, time_col)))


def lead_flag(col: str, rows: int, w: WindowSpec) -> Column:
    """The flag ``rows`` rows later in the series, 0 past its end."""
    return F.coalesce(F.lead(col, rows).over(w), F.lit(0)).cast("int")

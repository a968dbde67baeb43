"""Each area's series of yearly values: smoothing and periods of steady trend.

Series are short (one value a year), so an area's whole series travels as one row. Both
operators work on all series of an Arrow batch at once, in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.operators.areas import agreed_values

#: A period holds at least this many values, unless the whole series is shorter.
MIN_PERIOD = 3
#: What a further period costs, in squared points.
PERIOD_COST = 50.0
EQUAL = 1e-6


def yearly_series(df: DataFrame, measure: str = "basic") -> DataFrame:
    """One row per code: its years in order and their agreed values, ``code, years, values``."""
    series = agreed_values(df, measure, by_code=True)
    return series.select("code", F.col("series.year").alias("years"), F.col(f"series.{measure}").alias("values"))


def never_falling(values: np.ndarray, series: np.ndarray) -> np.ndarray:
    """For every series the closest one that never falls, by least squares.

    ``series`` numbers the series that each value belongs to; equal numbers stand together.
    Neighbouring blocks that fall are pooled into their mean, all of them at once, until none
    is left. Sums are compared as whole numbers, so equal means are seen as equal.
    """
    sums, sizes, owner = values.astype(np.int64), np.ones(len(values), np.int64), series
    while True:
        falls = (owner[1:] == owner[:-1]) & (sums[:-1] * sizes[1:] > sums[1:] * sizes[:-1])
        if not falls.any():
            return np.repeat(sums / sizes, sizes)
        first = np.flatnonzero(np.append(True, ~falls))
        sums, sizes, owner = np.add.reduceat(sums, first), np.add.reduceat(sizes, first), owner[first]


def _smooth(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        owner = np.repeat(np.arange(batch.num_rows), batch.column("values").value_lengths().to_numpy())
        values = batch.column("values").flatten()
        smoothed = never_falling(values.to_numpy(), owner)
        columns = [batch.column("code").take(pa.array(owner)), batch.column("years").flatten(), values, pa.array(smoothed)]
        yield pa.RecordBatch.from_arrays(columns, ["code", "year", "basic", "steady_basic"])


def steady_coverage(df: DataFrame) -> DataFrame:
    """Basic coverage per area and year beside the closest series that never falls."""
    return yearly_series(df).mapInArrow(_smooth, "code string, year int, basic int, steady_basic double")


def best_periods(years: np.ndarray, values: np.ndarray, min_period: int = MIN_PERIOD, cost: float = PERIOD_COST) -> tuple[np.ndarray, np.ndarray]:
    """Divide series of equal length (rows) into periods of straight trend.

    Returns, for each place, the last place of a period that starts there in the best
    division of the rest of the series, and that period's slope. Best is the least sum of
    squared distances from the periods' lines plus ``cost`` for each period; equal sums go to
    fewer periods, then to the earlier end. Works from the last value to the first, since the
    rest of a series is divided best whatever comes before it.
    """
    count, length = values.shape
    x, y = years - years[:, :1].astype(np.float64), values.astype(np.float64)
    least = min(min_period, length)
    total = np.full((count, length + 1), np.inf)
    periods = np.zeros((count, length + 1), np.int64)
    end, slope = np.zeros((count, length), np.int64), np.full((count, length), np.nan)
    total[:, length] = 0
    for start in range(length - least, -1, -1):
        for stop in range(start + least, length + 1):
            dx, dy = x[:, start:stop], y[:, start:stop]
            dx, dy = dx - dx.mean(1, keepdims=True), dy - dy.mean(1, keepdims=True)
            spread, together = (dx * dx).sum(1), (dx * dy).sum(1)
            rise = np.divide(together, spread, out=np.full(count, np.nan), where=spread > 0)
            error = np.maximum((dy * dy).sum(1) - np.nan_to_num(rise) * together, 0)
            new, more = error + cost + total[:, stop], periods[:, stop] + 1
            with np.errstate(invalid="ignore"):
                gain = total[:, start] - new
            better = np.isfinite(new) & ((gain >= EQUAL) | ((gain > -EQUAL) & (more < periods[:, start])))
            total[better, start], periods[better, start] = new[better], more[better]
            end[better, start], slope[better, start] = stop - 1, rise[better]
    return end, slope


def _divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch.column("years").value_lengths().to_numpy()
        first = np.concatenate([[0], np.cumsum(lengths)])
        years, values = (batch.column(c).flatten().to_numpy() for c in ("years", "values"))
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            places = first[rows][:, None] + np.arange(length)
            end, slope = best_periods(years[places], values[places])
            at, left = np.zeros(len(rows), np.int64), np.arange(len(rows))
            while len(left):
                last = end[left, at]
                rise = slope[left, at]
                columns = [
                    batch.column("code").take(pa.array(rows[left])),
                    pa.array(years[places[left, at]]),
                    pa.array(years[places[left, last]]),
                    pa.array(last - at + 1),
                    pa.array(rise, mask=np.isnan(rise)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["code", "first_year", "last_year", "n_values", "yearly_change"])
                left, at = left[last + 1 < length], last[last + 1 < length] + 1


def coverage_breaks(df: DataFrame) -> DataFrame:
    """Each area's periods of steady trend in basic coverage, one row per period."""
    return yearly_series(df).mapInArrow(_divide, "code string, first_year int, last_year int, n_values long, yearly_change double")

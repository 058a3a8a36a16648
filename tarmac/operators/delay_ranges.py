"""Ranges that hold a flight's arrival delay nine times out of ten.

A point prediction is widened by the errors that it makes on training flights
it was not fitted on.  Errors grow with the departure delay, so each band of
departure delays has its own range of errors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BANDS = (0, 15, 60)
COVERAGE = 0.9
# A band with fewer flights says too little about its tails and takes the errors of all bands.
LEAST_FLIGHTS = 200
ACCURACY = 100_000


def delay_band(delay: str = "DepDelay", bands: Sequence[int] = BANDS) -> Column:
    """Number of band edges that a departure delay reaches."""
    return sum((F.when(F.col(delay) >= edge, 1).otherwise(0) for edge in bands), F.lit(0))


def fit_error_ranges(errors: DataFrame, coverage: float = COVERAGE, bands: Sequence[int] = BANDS) -> list[tuple[float, float]]:
    """Lower and upper error of each band, from (``DepDelay``, ``error``) rows; one small row per band comes back."""
    tail = (1 - coverage) / 2
    ends = F.percentile_approx("error", [tail, 1 - tail], ACCURACY).alias("ends")
    rows = errors.groupBy(delay_band(bands=bands).alias("band")).agg(F.count(F.lit(1)).alias("n"), ends).collect()
    known = {r.band: tuple(r.ends) for r in rows if r.n >= LEAST_FLIGHTS}
    every = tuple(errors.agg(ends).first().ends or (0.0, 0.0))
    return [known.get(band, every) for band in range(len(bands) + 1)]


def add_ranges(vectors: DataFrame, model: Model, errors: Sequence[tuple[float, float]], *keep: str,
               bands: Sequence[int] = BANDS) -> DataFrame:
    """``keep``, ``lower`` and ``upper`` of rows with ``features`` and ``DepDelay``."""
    lower, upper = (F.element_at(F.array(*[F.lit(float(e[k])) for e in errors]), delay_band(bands=bands) + 1) for k in (0, 1))
    return model.transform(vectors).select(*keep, (F.col("prediction") + lower).alias("lower"), (F.col("prediction") + upper).alias("upper"))

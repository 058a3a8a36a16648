"""Comparing groups as if they all worked under the same conditions.

The value is explained by a least-squares fit with one effect per distinct
value of the group column and of every condition.  The fit needs only how
often two values occur together and the sum of the explained column there.
Spark counts these in one pass; the table has one row per pair of values that
occurs (carriers, airports, hours), however many flights there are, and the
effects are solved from it.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The solver stops when the equations hold to this share of their right-hand side.
PRECISION = 1e-13


def pair_totals(df: DataFrame, columns: Sequence[str], value: str) -> DataFrame:
    """(a, b, left, right, n, total): rows and summed ``value`` where column ``a`` holds ``left`` and ``b`` holds ``right``."""
    text = df.select(*[F.col(c).cast("string").alias(c) for c in columns], F.col(value).cast("long").alias("_value"))
    pairs = F.array(*[F.struct(F.lit(i).alias("a"), F.lit(j).alias("b"), F.col(columns[i]).alias("left"), F.col(columns[j]).alias("right"))
                      for i, j in combinations(range(len(columns)), 2)])
    return text.select("_value", F.inline(pairs)).groupBy("a", "b", "left", "right").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_value").alias("total"))


def solve_effects(rows: np.ndarray, cols: np.ndarray, counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Least-squares effects by conjugate gradients, from the non-zero entries of the symmetric count matrix.

    Scaled by each value's own count.  Directions that the data do not
    determine keep the value 0.
    """
    size = len(totals)
    own = np.zeros(size)
    own[rows[rows == cols]] = counts[rows == cols]
    scale = 1 / np.sqrt(own)
    entries = counts * scale[rows] * scale[cols]
    found, left = np.zeros(size), totals * scale
    step, error = left.copy(), left @ left
    goal = error * PRECISION**2
    for _ in range(20 * size):
        if error <= goal:
            break
        moved = np.bincount(rows, entries * step[cols], size)
        length = error / (step @ moved)
        found += length * step
        left -= length * moved
        error, before = left @ left, error
        step = left + error / before * step
    return found * scale


def adjusted_means(df: DataFrame, group: str, conditions: Sequence[str], value: str) -> list[tuple[str, int, float, float]]:
    """(group value, rows, mean, adjusted mean) of each value of ``group``.

    The adjusted mean is the mean fitted value over all rows if each had this
    group value and kept its conditions.  All columns must be without NULLs and
    ``value`` a whole number; at least one condition is needed.
    """
    columns = [group, *conditions]
    table = pair_totals(df, columns, value).toPandas()
    if table.empty:
        return []
    table["left"], table["right"] = list(zip(table["a"], table["left"])), list(zip(table["b"], table["right"]))
    # Every row of the table meets each other column once; one partner column gives each value's own totals.
    own = {}
    for a, b, side in [(0, 1, "left"), *[(0, j, "right") for j in range(1, len(columns))]]:
        part = table[(table["a"] == a) & (table["b"] == b)].groupby(side, sort=True)[["n", "total"]].sum()
        own |= {key: (int(n), int(total)) for key, n, total in part.itertuples()}
    places = {key: i for i, key in enumerate(own)}
    left, right = table["left"].map(places).to_numpy(), table["right"].map(places).to_numpy()
    n, total = (np.array(part, float) for part in zip(*own.values()))
    diagonal = np.arange(len(own))
    among = table["n"].to_numpy(float)
    mean = sum(t for (column, _), (_, t) in own.items() if column == 0) / sum(c for (column, _), (c, _) in own.items() if column == 0)
    effects = solve_effects(np.concatenate([left, right, diagonal]), np.concatenate([right, left, diagonal]),
                            np.concatenate([among, among, n]), total - mean * n)
    groups = [(name, *own[column, name], effects[places[column, name]]) for column, name in own if column == 0]
    centre = sum(count * effect for _, count, _, effect in groups) / sum(count for _, count, _, _ in groups)
    return [(name, count, amount / count, float(mean + effect - centre)) for name, count, amount, effect in groups]

"""Groups of people too large to single anyone out."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _best_cut(values: np.ndarray, people: np.ndarray, smallest: int) -> tuple[int, int] | None:
    """The value after which the people fall into the most equal halves, and the size of the smaller one."""
    distinct, at = np.unique(values, return_inverse=True)
    below = np.cumsum(np.bincount(at, people))[:-1].astype(np.int64)
    smaller = np.minimum(below, people.sum() - below)
    if not len(smaller) or smaller.max() < smallest:
        return None
    best = int(smaller.argmax())
    return int(distinct[best]), int(smaller[best])


def large_groups(people: DataFrame, within: str, attributes: Sequence[str], counted: str, smallest: int = 10) -> DataFrame:
    """Cut the people of each ``within`` value into groups of at least ``smallest``, by ranges of ``attributes``.

    A group is cut between two values of one attribute for as long as both sides stay large enough.
    The result has every group's smallest and largest value of each attribute, its ``employees``
    and those of them with ``counted`` set.  No range of a group reaches people of another one.  A
    ``within`` value with too few people has no group; NULL is a value like any other.  The attributes are
    whole numbers without NULLs.

    People are counted per combination of values first.  A task gets the combinations of one ``within`` value,
    so its size depends on how many values the attributes have and not on the number of people.
    """
    cells = people.groupBy(within, *attributes).agg(
        F.count(F.lit(1)).alias("employees"), F.count_if(F.col(counted)).alias(counted))
    ranges = [f"{a}_{end}" for a in attributes for end in ("from", "to")]

    def cut(pdf: pd.DataFrame) -> pd.DataFrame:
        values, n, marked = pdf[list(attributes)].to_numpy(), pdf["employees"].to_numpy(), pdf[counted].to_numpy()
        found, todo = [], [np.arange(len(pdf))] if n.sum() >= smallest else []
        while todo:
            group = todo.pop()
            cuts = [(best[1], -i, best[0]) for i in range(len(attributes))
                    if (best := _best_cut(values[group, i], n[group], smallest))]
            if cuts:
                _, i, last = max(cuts)
                low = values[group, -i] <= last
                todo += [group[low], group[~low]]
            else:
                ends = np.stack([values[group].min(0), values[group].max(0)], 1).ravel()
                found.append((pdf[within].iloc[0], *ends.tolist(), int(n[group].sum()), int(marked[group].sum())))
        return pd.DataFrame(found, columns=[within, *ranges, "employees", counted])

    columns = ", ".join([f"`{within}` {people.schema[within].dataType.simpleString()}", *(f"`{r}` int" for r in ranges),
                         "employees bigint", f"`{counted}` bigint"])
    return cells.groupBy(within).applyInPandas(cut, columns)

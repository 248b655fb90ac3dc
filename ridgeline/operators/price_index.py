"""Price index from repeat sales."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def repeat_sales(sales: DataFrame) -> DataFrame:
    """(earlier, later, n, growth): pairs of successive sales of one parcel by their months, with the sum of their log price ratios.

    ``sales`` has zip, parcel_full, event_date, document_number and a positive amount. Two sales in one month are no pair.
    """
    in_order = Window.partitionBy("zip", "parcel_full").orderBy("event_date", "document_number")
    month = F.trunc("event_date", "month")
    pairs = sales.select(F.lag(month).over(in_order).alias("earlier"), month.alias("later"),
                         (F.ln("amount") - F.ln(F.lag("amount").over(in_order))).alias("growth"))
    return pairs.where("earlier <> later").groupBy("earlier", "later").agg(F.count(F.lit(1)).alias("n"), F.sum("growth").alias("growth"))


def index_levels(pairs: list[tuple[dt.date, dt.date, int, float]]) -> list[tuple[dt.date, int, float | None]]:
    """(month, number of pairs, index) by month; least squares over all pairs, with the earliest month at 100.

    The index is null for months that no chain of pairs connects with the earliest one.
    """
    months = sorted({m for earlier, later, _, _ in pairs for m in (earlier, later)})
    at = {m: i for i, m in enumerate(months)}
    links, growth = np.zeros((len(months), len(months))), np.zeros(len(months))
    for earlier, later, n, total in pairs:
        i, j = at[earlier], at[later]
        links[i, j] += n
        links[j, i] += n
        growth[i] -= total
        growth[j] += total
    known = np.arange(len(months)) == 0
    while (wider := known | (links[known] > 0).any(0)).sum() > known.sum():
        known = wider
    free = np.flatnonzero(known)[1:]
    n_pairs = links.sum(1)
    levels = np.zeros(len(months))
    levels[free] = np.linalg.solve((np.diag(n_pairs) - links)[np.ix_(free, free)], growth[free])
    return [(m, int(n_pairs[i]), float(100 * np.exp(levels[i])) if known[i] else None) for i, m in enumerate(months)]

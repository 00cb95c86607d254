"""Keeping some vessels out of training, to judge a model on vessels it has not seen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(vessels: DataFrame) -> Column:
    """True for about a fifth of the vessels in ``vessels`` (distinct ``mmsi``), false for all others.

    The choice depends on the ids only. Of two vessels or more, at least one
    is held out and at least one is not.
    """
    place = F.xxhash64("mmsi")
    fifth = F.min(F.when(place % 5 == 0, place))
    found = vessels.agg(F.min(place).alias("least"), F.max(place).alias("most"), fifth.alias("fifth")).first()
    if found.least == found.most:
        return F.lit(False)
    # the ends of the order settle tables of few vessels
    chosen = (place % 5 == 0) & (place != found.most)
    if found.fifth in (None, found.most):
        chosen = place == found.least
    return F.coalesce(chosen, F.lit(False))

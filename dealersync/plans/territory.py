"""Responsibility for villages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .facts import pairs


def _leading_dealer(counts: DataFrame, area: str) -> DataFrame:
    """Per area the dealer with the most sales, ties to the smallest code, as the struct ``area_best``."""
    per_dealer = counts.where(F.col(area).isNotNull()).groupBy(area, "dealer_map_cd").agg(F.sum("n").alias("n"))
    best = F.max_by(F.struct("dealer_map_cd", "n"), F.struct("n", -F.col("dealer_map_cd")))
    return per_dealer.groupBy(area).agg(best.alias(f"{area}_best"))


def village_dealer_assignment(tables) -> DataFrame:
    """One responsible dealer for every village of the master, also where nothing was sold yet.

    It is the dealer with the most sales in the village, else in its
    sub-district, else in its state; ``level`` names the area that decided and
    ``sales`` is the dealer's number there. Sales are counted per village and
    dealer first, and the wider areas add up these counts.
    """
    villages = (tables.table("geo_villages").where(F.col("village_cd").isNotNull()).groupBy("village_cd")
                .agg(F.min("tehsil_cd").alias("tehsil_cd"), F.min("state_cd").alias("state_cd")))
    counts = (pairs(tables).where(F.col("village_cd").isNotNull()).groupBy("village_cd", "dealer_map_cd")
              .agg(F.count(F.lit(1)).alias("n")).join(villages, "village_cd"))
    areas = {"village_cd": "village", "tehsil_cd": "tehsil", "state_cd": "state"}
    placed = villages
    for area in areas:
        placed = placed.join(_leading_dealer(counts, area), area, "left")

    def first_found(field: str) -> Column:
        return F.coalesce(*[F.col(f"{a}_best").getField(field) for a in areas])

    level = F.coalesce(*[F.when(F.col(f"{a}_best").isNotNull(), F.lit(name)) for a, name in areas.items()],
                       F.lit("none"))
    return placed.select("village_cd", first_found("dealer_map_cd").alias("dealer_map_cd"), level.alias("level"),
                         F.coalesce(first_found("n"), F.lit(0)).cast("bigint").alias("sales"))

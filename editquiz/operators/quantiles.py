"""Exact quantiles of large groups without sorting them.

A mergeable sketch gives a fine grid of approximate quantiles per group.  The
values wanted lie between two known grid points, so one more pass counts what
is below those and looks at the few values in between.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Grid points; about 4 / GRID of a group's values are looked at for each quantile.
GRID = 1000
#: The sketch's rank error is at most the group's size over this, far less than a grid step.
ACCURACY = 100_000


def exact_quantiles(values: DataFrame, value: str, fractions: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """(by..., cuts): per group the quantile at each fraction, interpolated linearly between neighbours.

    The quantile at f lies at position (N - 1) f of the N sorted values.  Null
    values don't count; a group without values has no row.
    """
    rows = values.select(*by, F.col(value).alias("_v")).filter("_v is not null")
    if not by:
        # One group of all rows; a key that the optimiser can't fold keeps the joins below hash joins.
        found = exact_quantiles(rows.withColumn("_all", F.pmod(F.hash("_v"), F.lit(1))), "_v", fractions, ["_all"])
        return found.drop("_all")
    by = list(by)
    grid = F.percentile_approx("_v", [i / GRID for i in range(GRID + 1)], ACCURACY).alias("_grid")
    groups = rows.groupBy(*by).agg(F.count("*").alias("_n"), grid).filter("_n > 0")

    def wanted(i: int, f: float) -> Column:
        at = (F.col("_n") - 1) * F.lit(float(f))
        low = F.floor(at)
        high = F.least(low + 1, F.col("_n") - 1)
        first = F.greatest(F.floor(low * GRID / F.col("_n")) - 1, F.lit(0))
        last = F.least(F.ceil((high + 1) * GRID / F.col("_n")) + 1, F.lit(GRID))
        return F.struct(F.lit(i).alias("i"), low.alias("low"), high.alias("high"), (at - low).alias("part"),
                        F.get("_grid", first.cast("int")).alias("from"), F.get("_grid", last.cast("int")).alias("to"))

    places = groups.select(*by, F.array(*[wanted(i, f) for i, f in enumerate(fractions)]).alias("_w")).persist()
    # One row per group: the callers' groups are few (settings to compare), not keys of the data.
    met = rows.join(F.broadcast(places), by)
    below = met.groupBy(*by).agg(F.array(*[F.count_if(F.col("_v") < F.col("_w")[i]["from"]) for i in range(len(fractions))]).alias("_below"))
    near = met.select(*by, "_v", F.explode(F.filter("_w", lambda w: F.col("_v").between(w["from"], w["to"]))).alias("_p"))
    counted = near.groupBy(*by, "_p", "_v").agg(F.count("*").alias("_c"))
    order = Window.partitionBy(*by, "_p.i").orderBy("_v")
    counted = counted.withColumn("_until", F.sum("_c").over(order))
    counted = counted.join(F.broadcast(below), by)
    until = F.col("_until") + F.get("_below", F.col("_p.i"))

    def at(position: str) -> Column:
        inside = (F.col(f"_p.{position}") < until) & (F.col(f"_p.{position}") >= until - F.col("_c"))
        return F.max(F.when(inside, F.col("_v")))

    picked = counted.groupBy(*by, "_p").agg(at("low").alias("_a"), at("high").alias("_b"))
    cut = F.col("_a") + (F.col("_b") - F.col("_a")) * F.col("_p.part")
    pairs = picked.select(*by, F.struct(F.col("_p.i").alias("i"), cut.alias("cut")).alias("_q"))
    return pairs.groupBy(*by).agg(F.transform(F.sort_array(F.collect_list("_q")), lambda q: q["cut"]).alias("cuts"))

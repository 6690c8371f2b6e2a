"""Solving x = b + G x where x has one number per key and G is a Spark job.

The system is never written out: a caller only says how G spreads a vector, which
is a join and a grouping.  The steps are those of the stabilised biconjugate
gradient method, which needs far fewer rounds than applying G again and again.
Only sums over the vectors reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.session import discard, materialize

TOLERANCE = 1e-9
MAX_ROUNDS = 500


def solve_spread(start: DataFrame, spread: Callable[[DataFrame], DataFrame], tolerance: float = TOLERANCE,
                 max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(id, x) with x = b + G x, for `start` of (id, b).

    `spread` takes (id, x) and returns (id, y) with y = G x; ids it leaves out have
    0.  Rounds go on until no equation is off by more than `tolerance`.
    """
    def less_spread(state: DataFrame, name: str, into: str) -> DataFrame:
        y = spread(state.select("id", F.col(name).alias("x")))
        return state.join(y, "id", "left").withColumn(into, F.col(name) - F.coalesce("y", F.lit(0.0))).drop("y")

    zero = F.lit(0.0)
    state = materialize(start.select("id", zero.alias("x"), F.col("b").alias("r"), F.col("b").alias("first"),
                                     zero.alias("p"), zero.alias("v")), "solver-start")
    rho, alpha, omega = 1.0, 1.0, 1.0
    for _ in range(max_rounds):
        found = state.agg(F.max(F.abs("r")).alias("off"), F.sum(F.col("first") * F.col("r")).alias("rho")).head()
        if not found.off or found.off <= tolerance:
            return state.select("id", "x")
        if abs(found.rho) < 1e-30:  # the search has run dry: start it anew from here
            state, rho, alpha, omega = state.withColumn("first", F.col("r")).withColumn("p", zero).withColumn("v", zero), 1.0, 1.0, 1.0
            found = state.agg(F.sum(F.col("r") * F.col("r")).alias("rho")).head()
        beta = found.rho / rho * alpha / omega
        rho = found.rho
        half = materialize(less_spread(state.withColumn("p", F.col("r") + beta * (F.col("p") - omega * F.col("v"))), "p", "v"),
                           "solver-half")
        discard(state)
        alpha = rho / half.agg(F.sum(F.col("first") * F.col("v"))).head()[0]
        full = materialize(less_spread(half.withColumn("s", F.col("r") - alpha * F.col("v")), "s", "t"), "solver-full")
        discard(half)
        sums = full.agg(F.sum(F.col("t") * F.col("s")).alias("ts"), F.sum(F.col("t") * F.col("t")).alias("tt")).head()
        omega = sums.ts / sums.tt if sums.tt else 1.0
        state = materialize(full.select(
            "id", (F.col("x") + alpha * F.col("p") + omega * F.col("s")).alias("x"),
            (F.col("s") - omega * F.col("t")).alias("r"), "first", "p", "v"), "solver-state")
        discard(full)
    raise RuntimeError(f"no solution within {max_rounds} rounds")

"""Column functions that turn component scores into predictions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CF_SHARE = 0.05


def cf_score(user_mean: Column, item_mean: Column, neighbour_mean: Column,
             fallback: float = 3.7, weights: tuple[float, float, float] = (0.2, 0.4, 0.4)) -> Column:
    """The neighbour prediction; the first matching rule wins:

    no user mean -> fallback; no item mean -> user mean;
    a neighbour mean -> w0*neighbour + w1*user + w2*item; otherwise fallback.
    The fallback is a constant, not a computed global mean.
    """
    w_n, w_u, w_i = (F.lit(float(w)) for w in weights)
    blended = w_n * neighbour_mean + w_u * user_mean + w_i * item_mean
    return (F.when(user_mean.isNull(), F.lit(float(fallback)))
            .when(item_mean.isNull(), user_mean)
            .when(neighbour_mean.isNotNull(), blended)
            .otherwise(F.lit(float(fallback))))


def weighted_blend(cf: Column, model: Column, cf_share: float = CF_SHARE) -> Column:
    """cf_share * cf + (1 - cf_share) * model, unclipped."""
    w = float(cf_share)
    return F.lit(w) * cf + F.lit(1.0 - w) * model


def blend_or_cf(cf: Column, model: Column, cf_share: float = CF_SHARE) -> Column:
    """The blend where a model score exists, otherwise the CF score alone."""
    return F.when(model.isNull(), cf).otherwise(weighted_blend(cf, model, cf_share))


def clip(prediction: Column, low: float | None = None, high: float | None = None) -> Column:
    """Optional bounds on a prediction; predictions are unclipped by default."""
    out = prediction
    if low is not None:
        out = F.greatest(out, F.lit(float(low)))
    if high is not None:
        out = F.least(out, F.lit(float(high)))
    return out


def exact_square(error: Column) -> Column:
    """The squared error as a decimal, so that sums don't depend on the order of rows."""
    return (error * error).cast("decimal(28,18)")

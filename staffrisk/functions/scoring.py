"""Metric expressions over confusion counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Recall is weighted above precision: the project's F-beta uses beta = 1.5.
BETA = 1.5
# Score bins used to tune and apply the decision threshold.
BINS = 1000


def _c(x):
    return F.col(x) if isinstance(x, str) else x


def safe_ratio(num, den) -> Column:
    """num / den, 0 when den is 0."""
    num, den = _c(num), _c(den)
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def f_beta(tp, fp, fn, beta: float = BETA) -> Column:
    """(1 + b^2) tp / ((1 + b^2) tp + b^2 fn + fp); 0 when the denominator is 0.

    Written with integer weights for beta = 1.5 (13 tp / (13 tp + 9 fn + 4 fp)).
    """
    tp, fp, fn = _c(tp), _c(fp), _c(fn)
    if beta == 1.5:
        num = F.lit(13) * tp
        den = num + F.lit(9) * fn + F.lit(4) * fp
    else:
        b2 = beta * beta
        num = F.lit(1 + b2) * tp
        den = num + F.lit(b2) * fn + fp
    return safe_ratio(num, den)


def score_bin(score, bins: int = BINS) -> Column:
    return F.floor(_c(score) * bins).cast("int")


def flag_at(score, threshold: float, bins: int = BINS) -> Column:
    """score at or above the threshold, judged on the bin grid the threshold came from."""
    return score_bin(score, bins) >= F.lit(int(round(threshold * bins)))

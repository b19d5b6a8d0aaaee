"""Reports that turn scores into HR actions: rankings, summaries, fairness and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffrisk.functions.ordering import unpivot_levels, with_group_position, with_position
from staffrisk.functions.scoring import safe_ratio
from staffrisk.operators.metrics import deciles


def risk_ranked(scored: DataFrame, score: str = "score", key: str = "emp_id", name: str = "risk_rank") -> DataFrame:
    """Global rank by score (ties to the lower key) without a single-partition window."""
    return with_position(scored, [F.desc(score), F.asc(key)], name)


def rank_at_risk(scored: DataFrame, k: int, score: str = "score", key: str = "emp_id") -> DataFrame:
    """The k highest scores, ties to the lower key: a top-k that keeps k rows per task."""
    top = scored.orderBy(F.desc(score), F.asc(key)).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc(score), F.asc(key))).cast("int"))


def rank_within(scored: DataFrame, group, k: int, score: str = "score", key: str = "emp_id") -> DataFrame:
    """Top k per group. ``row_number() <= k`` lets Spark keep k rows per group in
    each task before the shuffle, so a group holding most rows stays cheap."""
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(F.desc(score), F.asc(key))
    return scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def group_rank(scored: DataFrame, group: str, name: str, score: str = "score", key: str = "emp_id") -> DataFrame:
    """Rank of every row inside its group, spread over many tasks for a hot group."""
    return with_group_position(scored, [group], [F.desc(score), F.asc(key)], name)


def retention_summary(scored: DataFrame, dims=("site_code", "dept")) -> DataFrame:
    """Headcount, flagged and mean score per (site, dept), per site and in total."""
    dims = list(dims)
    agg = scored.rollup(*dims).agg(
        F.count(F.lit(1)).alias("headcount"), F.count_if("flagged").alias("flagged"),
        F.avg("score").alias("mean_score"), F.grouping_id().alias("_g"))
    # grouping_id sets one bit per rolled-up dimension.
    level = F.lit(len(dims)) - F.bit_count("_g")
    return agg.select(level.cast("int").alias("level"), *dims, "headcount", "flagged", "mean_score")


def psi_table(ref: DataFrame, cur: DataFrame, bin_expr, bins=None, floor: float = 1e-4,
              name: str = "bin") -> DataFrame:
    """Population stability per bin: shares raised to ``floor``, (p_cur - p_ref) ln(p_cur / p_ref)."""
    r = ref.select(bin_expr.alias(name)).groupBy(name).agg(F.count(F.lit(1)).alias("_nr"))
    c = cur.select(bin_expr.alias(name)).groupBy(name).agg(F.count(F.lit(1)).alias("_nc"))
    j = r.join(c, r[name].eqNullSafe(c[name]), "full").select(
        F.coalesce(r[name], c[name]).alias(name), F.coalesce("_nr", F.lit(0)).alias("_nr"),
        F.coalesce("_nc", F.lit(0)).alias("_nc"))
    if bins is not None:
        grid = ref.sparkSession.createDataFrame([(b,) for b in bins], f"{name} int")
        j = grid.join(j, name, "left").fillna(0, ["_nr", "_nc"])
    return psi_terms(j, [], name, floor)


def psi_by_feature(rows: DataFrame, is_ref, is_cur, features: dict, floor: float = 1e-4) -> DataFrame:
    """``psi_table`` of several features (name to bin as text) from one pass over ``rows``."""
    sided = rows.select(is_ref.alias("_ref"), is_cur.alias("_cur"), *[e.alias(f"_f{i}") for i, e in enumerate(features.values())])
    long = unpivot_levels(sided, {k: F.col(f"_f{i}") for i, k in enumerate(features)}, ["_ref", "_cur"], "feature", "bin")
    counts = long.where("_ref or _cur").groupBy("feature", "bin").agg(
        F.count_if("_ref").alias("_nr"), F.count_if("_cur").alias("_nc"))
    return psi_terms(counts, ["feature"], "bin", floor)


def psi_terms(counts: DataFrame, group: list[str], name: str, floor: float) -> DataFrame:
    """Shares and stability term of each bin from its counts ``_nr`` and ``_nc``."""
    every = Window.partitionBy(*(group or [F.lit(1)]))  # one row per bin
    pr = F.greatest(F.col("_nr") / F.sum("_nr").over(every), F.lit(floor))
    pc = F.greatest(F.col("_nc") / F.sum("_nc").over(every), F.lit(floor))
    out = counts.select(*group, name, pr.alias("p_ref"), pc.alias("p_cur"))
    return out.withColumn("psi_term", (F.col("p_cur") - F.col("p_ref")) * F.log(F.col("p_cur") / F.col("p_ref")))


def age_band(yr, birth_year):
    age = F.col(yr) - F.col(birth_year)
    return (F.when(F.col(birth_year).isNull(), F.lit(None).cast("string"))
            .when(age < 30, "<30").when(age < 40, "30-39").when(age < 50, "40-49").otherwise("50+"))


def recall_by_group(test: DataFrame, attrs: dict) -> DataFrame:
    """Recall and flag rate per value of each attribute, with the gap to overall recall."""
    d = test.where(F.col("resigned").isNotNull())
    overall = d.agg(safe_ratio(F.count_if((F.col("resigned") == 1) & F.col("flagged")),
                               F.count_if(F.col("resigned") == 1)).alias("r")).first()["r"]
    parts = []
    for name, expr in attrs.items():
        parts.append(d.groupBy(expr.cast("string").alias("value")).agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("resigned") == 1).alias("leavers"),
            F.count_if((F.col("resigned") == 1) & F.col("flagged")).alias("tp"),
            F.count_if("flagged").alias("_f")).select(F.lit(name).alias("attribute"), "*"))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.select(
        "attribute", "value", "n", "leavers", "tp", safe_ratio("tp", "leavers").alias("recall"),
        (F.col("_f") / F.col("n")).alias("flag_rate"),
        (safe_ratio("tp", "leavers") - F.lit(float(overall or 0.0))).alias("gap"))


def calibration_by_decile(test: DataFrame, score: str = "score", key: str = "emp_id") -> DataFrame:
    d = deciles(test.where(F.col("resigned").isNotNull()), [F.desc(score), F.asc(key)])
    g = d.groupBy("decile").agg(F.count(F.lit(1)).alias("n"), F.avg(score).alias("mean_score"),
                                F.avg(F.col("resigned").cast("double")).alias("observed"),
                                F.sum("resigned").alias("_l"))
    up = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = Window.partitionBy(F.lit(1))  # ten rows
    return g.select("decile", "n", "mean_score", "observed",
                    safe_ratio(F.sum("_l").over(up), F.sum("_l").over(every)).alias("cum_recall"))


def factor_lift(rows: DataFrame, factors: dict, label: str = "resigned") -> DataFrame:
    """Resignation rate per level of each factor and its ratio to the overall rate."""
    d = rows.where(F.col(label).isNotNull())
    long = unpivot_levels(d.select(F.col(label).alias("_y"), *[e.alias(f"_f{i}") for i, e in enumerate(factors.values())]),
                          {k: F.col(f"_f{i}") for i, k in enumerate(factors)}, ["_y"])
    g = long.groupBy("factor", "level").agg(F.count(F.lit(1)).alias("n"), F.sum("_y").cast("long").alias("leavers"))
    rate = F.col("leavers") / F.col("n")
    # The levels of any one factor add up to all rows.
    every = Window.partitionBy("factor")
    overall = F.sum("leavers").over(every) / F.sum("n").over(every)
    return g.select("factor", "level", "n", "leavers", rate.alias("rate"), F.try_divide(rate, overall).alias("lift"))


def leave_band(leave="leave_days", work="work_days", steps: int = 20) -> F.Column:
    """Largest k with k * work <= steps * leave, written as k / steps with two decimals."""
    k = F.floor(F.lit(steps) * F.col(leave) / F.col(work))
    # Exact check against floating error: step k down or up until k*work <= steps*leave < (k+1)*work.
    k = F.when(k * F.col(work) > F.lit(steps) * F.col(leave), k - 1).otherwise(k)
    k = F.when((k + 1) * F.col(work) <= F.lit(steps) * F.col(leave), k + 1).otherwise(k)
    return F.when(F.col(work) > 0, F.format_string("%.2f", k / F.lit(float(steps))))



def rate_by_band(rows: DataFrame, group: str, value: str, bands, label: str = "resigned") -> DataFrame:
    """Resignation rate per group and band of a numeric column; ``bands`` lists
    (lower bound, name) in increasing order, the first band taking everything below."""
    band = F.lit(bands[0][1])
    for lo, name in bands[1:]:
        band = F.when(F.col(value) >= lo, F.lit(name)).otherwise(band)
    d = rows.where(F.col(label).isNotNull()).withColumn("tenure_band", band)
    g = d.groupBy(group, "tenure_band").agg(F.count(F.lit(1)).alias("n"), F.sum(label).cast("long").alias("leavers"))
    return g.withColumn("rate", F.col("leavers") / F.col("n"))

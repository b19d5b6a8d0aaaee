"""Reporting lines: spans of control, chain depth, team attrition and peer exits.

Chains are followed by doubling: in each round an employee's chain takes over that
of its last member, so the number of rounds grows with the logarithm of the depth
and the staff table is read and cleaned once. Each round is written to a table to
keep the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffrisk.functions.ordering import with_group_position
from staffrisk.operators.panel import CLEAN_CTES_SQL
from staffrisk.session import materialize


def manager_span(staff_clean: DataFrame, exits_clean: DataFrame) -> DataFrame:
    s = staff_clean.where(F.col("manager_id").isNotNull()).select("emp_id", "manager_id")
    left = exits_clean.select("emp_id", F.lit(True).alias("_left"))
    g = s.join(left, "emp_id", "left").groupBy("manager_id").agg(
        F.count(F.lit(1)).alias("direct"), F.count_if(F.col("_left").isNull()).alias("active"))
    ids = staff_clean.select(F.col("emp_id").alias("_id"), F.lit(True).alias("known"))
    j = g.join(ids, g.manager_id == ids._id, "left")
    return j.select("manager_id", "direct", "active", F.coalesce("known", F.lit(False)).alias("known"))


def reporting_chains(staff_clean: DataFrame) -> DataFrame:
    """Per employee: depth, top_id, end ('root', 'dangling', 'cycle') and ``path``.

    ``path`` lists the staff employees above the employee, nearest first, up to
    where the chain stops; it is what team reports expand. A chain stops at an
    employee without a manager, at a manager without a staff record, or before
    anyone would appear twice. Chains of any length are followed to their end.
    """
    s = staff_clean.select("emp_id", "manager_id")
    ids = s.select(F.col("emp_id").alias("_id"))
    known = F.col("_id").isNotNull()
    chains = materialize(s.join(ids, s.manager_id == ids._id, "left").select(
        "emp_id", F.when(known, F.array("manager_id")).otherwise(F.array().cast("array<bigint>")).alias("path"),
        F.when(~known, F.when(F.col("manager_id").isNull(), "root").otherwise("dangling")).alias("end")))
    while not chains.where("end is null").isEmpty():
        # Each open chain is continued by that of its last member, so lengths double.
        onward = chains.select(F.col("emp_id").alias("_last"), F.col("path").alias("_path"), F.col("end").alias("_end"))
        whole = F.concat(F.array("emp_id"), "path", "_path")
        grown = (chains.where("end is null").withColumn("_last", F.element_at("path", -1)).join(onward, "_last")
                 .withColumn("_once", F.array_distinct(whole))
                 .select("emp_id", F.expr("slice(_once, 2, size(_once) - 1)").alias("path"),
                         F.when(F.size("_once") < F.size(whole), "cycle").otherwise(F.col("_end")).alias("end")))
        chains = materialize(chains.where("end is not null").unionByName(grown))
    return chains.select("emp_id", F.size("path").alias("depth"),
                         F.coalesce(F.try_element_at("path", F.lit(-1)), F.col("emp_id")).alias("top_id"), "end", "path")


def org_depth(staff_clean: DataFrame) -> DataFrame:
    return reporting_chains(staff_clean).select("emp_id", F.col("depth").cast("int").alias("depth"), "top_id", "end")


def team_attrition_by_manager(staff_clean: DataFrame, exits_clean: DataFrame) -> DataFrame:
    """Voluntary leavers among all direct and indirect reports of each manager, per exit year.

    (manager, report) pairs come from each report's own chain, so their number
    is employees times chain depth, never all pairs of a team.
    """
    chains = reporting_chains(staff_clean)
    pairs = chains.select(F.explode("path").alias("manager_id"), F.col("emp_id").alias("report_id")).distinct()
    size = pairs.groupBy("manager_id").agg(F.count(F.lit(1)).alias("org_size"))
    vol = exits_clean.where("voluntary").select(F.col("emp_id").alias("report_id"),
                                                F.year("exit_date").cast("int").alias("exit_year"))
    leavers = pairs.join(vol, "report_id").groupBy("manager_id", "exit_year").agg(
        F.count(F.lit(1)).alias("leavers"))
    return leavers.join(size, "manager_id").select("manager_id", "exit_year", "org_size", "leavers")


def peer_exit_exposure(labels: DataFrame, staff_clean: DataFrame, exits_clean: DataFrame) -> DataFrame:
    """Teammates (same manager) and how many of them resigned in the label year.

    Team sizes and resignations are counted per (manager, year) and joined
    back, so no pairs of teammates are formed.
    """
    m = staff_clean.where(F.col("manager_id").isNotNull()).select("emp_id", "manager_id")
    vol = exits_clean.where("voluntary").select("emp_id", F.year("exit_date").cast("int").alias("exit_year"))
    team = m.groupBy("manager_id").agg(F.count(F.lit(1)).alias("_members"))
    team_exits = m.join(vol, "emp_id").groupBy("manager_id", F.col("exit_year").alias("yr")).agg(
        F.count(F.lit(1)).alias("_ex"))
    own = vol.withColumnRenamed("exit_year", "_own_year")
    j = (labels.join(m, "emp_id").join(team, "manager_id")
         .join(team_exits, ["manager_id", "yr"], "left")
         .join(own, "emp_id", "left"))
    self_exit = F.when(F.col("_own_year") == F.col("yr"), 1).otherwise(0)
    return j.select("emp_id", "yr", (F.col("_members") - 1).cast("long").alias("team_size"),
                    (F.coalesce("_ex", F.lit(0)) - self_exit).cast("long").alias("peer_exits"), "resigned")


def nearest_in_service(staff_clean: DataFrame, serving: DataFrame) -> DataFrame:
    """For each row of ``serving``, the first person above who is in ``serving`` too.

    Returns emp_id, talk_with and steps_up (manager links followed to that person). The
    search passes over managers who have left and ends without result at a missing or
    unknown manager, or at anyone already passed.

    Only the links of people who left are followed further. Each round joins every open
    link to the one it leads to, so their lengths double, and links still open when they
    are longer than the number of people who left run in a circle.
    """
    people = staff_clean.select("emp_id", "manager_id").join(serving.select("emp_id", F.lit(True).alias("serves")), "emp_id", "left")
    people = materialize(people.select("emp_id", F.col("manager_id").alias("to"), F.coalesce("serves", F.lit(False)).alias("serves")))
    links = materialize(people.where("not serves").select("emp_id", "to", F.lit(1).cast("long").alias("steps")))
    length, most = 1, links.count()
    while length <= most:
        onward = links.select(F.col("emp_id").alias("to"), F.col("to").alias("next"), F.col("steps").alias("more"))
        joined = links.join(onward, "to", "left")
        if joined.where("more is not null").isEmpty():
            break
        links = materialize(joined.select("emp_id", F.when(F.col("more").isNull(), F.col("to")).otherwise(F.col("next")).alias("to"),
                                          (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")))
        length *= 2
    onward = links.select(F.col("emp_id").alias("to"), F.col("to").alias("next"), F.col("steps").alias("more"))
    reached = people.where("serves").join(onward, "to", "left").select(
        "emp_id", F.when(F.col("more").isNull(), F.col("to")).otherwise(F.col("next")).alias("to"),
        (F.coalesce("more", F.lit(0)) + 1).cast("int").alias("steps_up"))
    found = serving.select(F.col("emp_id").alias("talk_with"))
    ends = reached.join(found, (F.col("to") == F.col("talk_with")) & (F.col("to") != F.col("emp_id")), "left")
    return ends.select("emp_id", "talk_with", F.when(F.col("talk_with").isNotNull(), F.col("steps_up")).alias("steps_up"))


def retention_worklist(staff_clean: DataFrame, scored: DataFrame) -> DataFrame:
    """``scored`` (emp_id, score, flagged) with who holds the retention talk and the place in that person's list."""
    found = scored.select("emp_id", "score", "flagged").join(nearest_in_service(staff_clean, scored), "emp_id")
    ranked = with_group_position(found, ["talk_with"], [F.desc("score"), F.asc("emp_id")], "list_rank")
    return ranked.select("emp_id", "score", "flagged", "talk_with", "steps_up", F.col("list_rank").cast("long").alias("list_rank"))


# Reference SQL (DuckDB dialect): chains walked upward with a recursive query.
_WALK_SQL = f"""{CLEAN_CTES_SQL},
walk AS (
  SELECT emp_id, emp_id AS cur, [emp_id] AS path, 0 AS depth FROM cs
  UNION ALL
  SELECT w.emp_id, c.manager_id, list_append(w.path, c.manager_id), w.depth + 1
  FROM walk w JOIN cs c ON c.emp_id = w.cur
  WHERE c.manager_id IS NOT NULL AND c.manager_id IN (SELECT emp_id FROM cs)
    AND NOT list_contains(w.path, c.manager_id))"""

ORG_DEPTH_SQL = f"""WITH RECURSIVE {_WALK_SQL}
SELECT w.emp_id, CAST(w.depth AS INTEGER) AS depth, w.cur AS top_id,
       CASE WHEN c.manager_id IS NULL THEN 'root'
            WHEN c.manager_id NOT IN (SELECT emp_id FROM cs) THEN 'dangling' ELSE 'cycle' END AS "end"
FROM walk w JOIN cs c ON c.emp_id = w.cur
WHERE c.manager_id IS NULL OR c.manager_id NOT IN (SELECT emp_id FROM cs) OR list_contains(w.path, c.manager_id)
"""

TEAM_ATTRITION_BY_MANAGER_SQL = f"""WITH RECURSIVE {_WALK_SQL},
pairs AS (SELECT DISTINCT cur AS manager_id, emp_id AS report_id FROM walk WHERE depth > 0),
size AS (SELECT manager_id, count(*) AS org_size FROM pairs GROUP BY 1),
lv AS (SELECT p.manager_id, CAST(year(ce.exit_date) AS INTEGER) AS exit_year, count(*) AS leavers
       FROM pairs p JOIN ce ON ce.emp_id = p.report_id WHERE ce.voluntary GROUP BY 1, 2)
SELECT lv.manager_id, lv.exit_year, CAST(size.org_size AS BIGINT) AS org_size, CAST(lv.leavers AS BIGINT) AS leavers
FROM lv JOIN size USING (manager_id)
"""

MANAGER_SPAN_SQL = f"""WITH {CLEAN_CTES_SQL}
SELECT s.manager_id, CAST(count(*) AS BIGINT) AS direct, CAST(count(*) FILTER (WHERE ce.emp_id IS NULL) AS BIGINT) AS active,
       s.manager_id IN (SELECT emp_id FROM cs) AS known
FROM cs s LEFT JOIN ce USING (emp_id) WHERE s.manager_id IS NOT NULL GROUP BY s.manager_id
"""

PEER_EXIT_EXPOSURE_SQL = f"""WITH {CLEAN_CTES_SQL}
SELECT l.emp_id, l.yr,
       CAST((SELECT count(*) FROM cs t WHERE t.manager_id = s.manager_id AND t.emp_id <> l.emp_id) AS BIGINT) AS team_size,
       CAST((SELECT count(*) FROM cs t JOIN ce x ON x.emp_id = t.emp_id
             WHERE t.manager_id = s.manager_id AND t.emp_id <> l.emp_id AND x.voluntary
               AND year(x.exit_date) = l.yr) AS BIGINT) AS peer_exits,
       l.resigned
FROM lab_base l JOIN cs s ON s.emp_id = l.emp_id WHERE s.manager_id IS NOT NULL
"""

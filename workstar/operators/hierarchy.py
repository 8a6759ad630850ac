"""Reporting-line graph operators: closure, levels and cycles.

The graph is an edge DataFrame (employee_id -> manager_id).  Searches run as
breadth-first rounds of joins: each round extends the newest pairs by one
edge and drops pairs already seen, so cycles end the search and every pair is
found at its shortest depth.  The number of rounds is the longest shortest
path, not the number of employees.  Each round's result is checkpointed to
the shared checkpoint folder, which keeps plans small and lets a lost
executor's work be re-read instead of recomputed from the first round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workstar.session import checkpoint_root


def reporting_edges(lines: DataFrame) -> DataFrame:
    """Distinct employee -> manager edges with a manager (self-loops kept)."""
    return lines.filter(F.col("manager_id").isNotNull()).select("employee_id", "manager_id").distinct()


def _settle(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ancestor_pairs(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(employee_id, ancestor_id, depth) for every ancestor reachable by >= 1 edge.

    Pairs with ancestor_id == employee_id mark an employee on a cycle, at the
    length of its shortest cycle; they are not extended further.
    """
    step = edges.select(F.col("employee_id").alias("_src"), F.col("manager_id").alias("_dst"))
    frontier = _settle(edges.select("employee_id", F.col("manager_id").alias("ancestor_id"),
                                    F.lit(1).alias("depth")))
    rounds_found = [frontier]
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        rounds += 1
        grow = frontier.filter(F.col("employee_id") != F.col("ancestor_id"))
        nxt = grow.join(step, grow["ancestor_id"] == step["_src"]).select(
            "employee_id", F.col("_dst").alias("ancestor_id"), (F.col("depth") + 1).alias("depth"))
        seen = _union(rounds_found).select("employee_id", "ancestor_id")
        nxt = _settle(nxt.distinct().join(seen, ["employee_id", "ancestor_id"], "left_anti"))
        if nxt.isEmpty():
            break
        rounds_found.append(nxt)
        frontier = nxt
    return _union(rounds_found)


def levels_from_roots(lines: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(employee_id, level, root_id): fewest edges up to a root and that root.

    A root is an employee with a reporting line naming no manager.  Searching
    down from all roots at once assigns each employee at its first (lowest)
    level, picking the smallest root among equally near ones.
    """
    down = reporting_edges(lines).select(F.col("manager_id").alias("_up"), F.col("employee_id").alias("_down"))
    roots = lines.filter(F.col("manager_id").isNull()).select("employee_id").distinct()
    frontier = _settle(roots.select("employee_id", F.lit(0).alias("level"), F.col("employee_id").alias("root_id")))
    rounds_found = [frontier]
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        rounds += 1
        nxt = frontier.join(down, frontier["employee_id"] == down["_up"]).groupBy(
            F.col("_down").alias("employee_id")).agg(
            F.min(F.col("level") + 1).alias("level"), F.min("root_id").alias("root_id"))
        placed = _union(rounds_found).select("employee_id")
        nxt = _settle(nxt.join(placed, "employee_id", "left_anti"))
        if nxt.isEmpty():
            break
        rounds_found.append(nxt)
        frontier = nxt
    return _union(rounds_found)


def hierarchy_closure(edges: DataFrame, max_depth: int | None = None) -> DataFrame:
    """(employee_id, ancestor_id, depth) at any depth, shortest depth, never the employee itself.

    ``edges`` has employee_id and manager_id columns.  Cycles end the search;
    ``max_depth`` optionally bounds the number of rounds.
    """
    rounds = None if max_depth is None else max(max_depth - 1, 0)
    pairs = ancestor_pairs(edges, rounds)
    return pairs.filter(F.col("employee_id") != F.col("ancestor_id"))


def employee_manager(employees: DataFrame, edges: DataFrame) -> DataFrame:
    """Each employee with the manager(s) named on their edges, the manager looked up as an employee.

    An employee without an edge keeps one row with NULL manager columns.
    """
    e = edges.select(F.col("employee_id").alias("_e"), "manager_id").distinct()
    with_mgr = employees.join(e, employees["employee_id"] == e["_e"], "left").drop("_e")
    mgr = employees.select(F.col("employee_id").alias("_m"), F.col("employee_sk").alias("manager_sk"),
                           F.col("name").alias("manager_name"))
    return with_mgr.join(mgr, with_mgr["manager_id"] == mgr["_m"], "left").drop("_m")


def all_ancestors(edges: DataFrame) -> DataFrame:
    """(employee_id, ancestor_id) of every manager at any depth, never the employee itself.

    Each round joins the pairs found so far with themselves and so doubles the reach: the rounds
    grow with the logarithm of the depth.  Cycles end when no new pair appears.
    """
    pairs = _settle(edges.select("employee_id", F.col("manager_id").alias("ancestor_id")).distinct())
    known = pairs.count()
    while True:
        further = pairs.select(F.col("employee_id").alias("ancestor_id"), F.col("ancestor_id").alias("_next"))
        longer = pairs.join(further, "ancestor_id").select("employee_id", F.col("_next").alias("ancestor_id"))
        pairs = _settle(pairs.unionByName(longer).distinct())
        found = pairs.count()
        if found == known:
            return pairs.filter(F.col("employee_id") != F.col("ancestor_id"))
        known = found

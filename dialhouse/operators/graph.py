"""Iterative graph algorithms: root finding and connected components.

Both algorithms need a number of iterations logarithmic in the length of the longest path, and use
only aggregations and joins, so a node's neighbours are never collected in one place.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dialhouse.operators.joins import join_skewed
from dialhouse.session import materialize, scratch_folder
from dialhouse.storage import Storage, WorkFolder

# Three pointer jumps per iteration cover four times the distance with a single checkpoint write.
_JUMPS_PER_PASS = 3


class _IterationCheckpointer:
    """Checkpoints each iteration's result to shared storage so that it survives executor loss."""

    def __init__(self, spark: SparkSession):
        self._root = scratch_folder(spark, "passes")
        self._storage = Storage(spark, self._root)
        self._folders: list[WorkFolder] = []

    def save(self, df: DataFrame, count_condition: Column) -> tuple[DataFrame, int]:
        """Checkpoint ``df`` and return it with the number of rows matching ``count_condition``."""
        self._folders.append(self._storage.work_folder(self._root))
        obs = Observation()
        saved_df = materialize(
            df.observe(obs, F.count_if(count_condition).alias("rows")),
            self._folders[-1].path,
        )
        return saved_df, obs.get["rows"]

    def discard_earlier(self) -> None:
        while len(self._folders) > 1:
            self._folders.pop(0).discard()


def find_roots(edges: DataFrame) -> DataFrame:
    """Find each node's root by following ``(node, parent)`` edges, with at most one parent per node.

    Returns ``(node, root, hops)`` for each node with a parent, with nulls if its path enters a cycle.
    Pointer jumping extends each path by that of the node it has reached, so every iteration multiplies
    the distance covered. Resolved paths are never rewritten.
    """
    checkpointer = _IterationCheckpointer(edges.sparkSession)
    ended = F.col("ended")
    active = edges.selectExpr("node", "parent AS root", "1L AS hops", "false AS ended")
    resolved, active_count = active.limit(0), None
    while active_count != 0:
        all_paths = resolved.union(active)
        for _ in range(_JUMPS_PER_PASS):
            active = _jump_pointers(active, all_paths)
        paths, new_active_count = checkpointer.save(active, ~ended)
        resolved = resolved.union(paths.filter(ended))
        active = paths.filter(~ended)
        # The shortest active acyclic path always resolves in the next iteration, so no progress means only cycles.
        if new_active_count == active_count:
            break
        active_count = new_active_count
    return resolved.drop("ended").unionByName(
        active.select("node"), allowMissingColumns=True
    )


def _jump_pointers(paths: DataFrame, all_paths: DataFrame) -> DataFrame:
    """Extend each path by that of its last node, marking it as ended if that node has no path."""
    next_paths = all_paths.toDF("root", "next_root", "more_hops", "next_ended")
    return join_skewed(paths, next_paths, "root", "left").selectExpr(
        "node",
        "coalesce(next_root, root) AS root",
        "hops + coalesce(more_hops, 0) AS hops",
        "coalesce(next_ended, true) AS ended",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of undirected ``(node, other)`` edges.

    Returns ``(node, leader)`` for every non-leader node, where the leader is the smallest node in the
    component. This is the alternating star algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014); the number of edges never grows between iterations.
    """
    checkpointer = _IterationCheckpointer(edges.sparkSession)
    edges = edges.filter(F.col("node") != F.col("other")).select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("leader"),
    )
    while True:
        edges, moved_count = checkpointer.save(
            _small_star(_large_star(edges)), F.col("moved")
        )
        checkpointer.discard_earlier()
        edges = edges.drop("moved")
        if not moved_count:
            return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its leader's own smallest leader, if it has one."""
    min_leaders = edges.groupBy("node").agg(F.min("leader")).toDF("leader", "above")
    return (
        join_skewed(edges, min_leaders, "leader", "left")
        .groupBy("node", F.coalesce("above", "leader").alias("leader"))
        .agg(F.bool_or(F.isnotnull("above")).alias("moved"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest leader, and attach its other leaders to that one."""
    minima = edges.groupBy("node").agg(
        F.min("leader").alias("least"), F.bool_or("moved").alias("any_moved")
    )
    is_min_leader = F.col("leader") == F.col("least")
    return join_skewed(edges, minima, "node", "left").select(
        F.when(is_min_leader, F.col("node")).otherwise(F.col("leader")).alias("node"),
        F.col("least").alias("leader"),
        (F.col("moved") | F.col("any_moved") | ~is_min_leader).alias("moved"),
    )

"""Ancestor traversal and connected components in a logarithmic number of passes.

The operators use pointer jumping: each pass merges a node's state with that of its ancestors, quadrupling
the distance covered. No step enumerates all node-ancestor pairs, which would be quadratic for a long
chain. Every pass is materialized to shared storage, so losing an executor only reruns one task. Both
sides of each join come directly from a shuffle, which lets adaptive execution handle skewed ancestor keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from twinsite.operators.scans import Measure, Span, ordered_scan
from twinsite.workspace import materialize

# Number of walks concatenated per pass. A factor of 4 needs half as many passes as 2, with no extra shuffles.
_JUMP_FACTOR = 4


class AncestorTraversal:
    """Follow ``parent`` links from every node until reaching a root or detecting a cycle.

    ``parent_links`` has one row per ``node``. A walk ends at a node whose parent is null or has no row.
    """

    def __init__(self, parent_links: DataFrame) -> None:
        # A row of pass k summarizes the first _JUMP_FACTOR**k nodes of a walk: the ``last`` node, ``steps`` away,
        # the minimum node (``least``), first reached after ``least_steps``, and the ``next`` node to visit.
        self._passes = [
            parent_links.selectExpr(
                "node",
                "node AS last",
                "0L AS steps",
                "node AS least",
                "0L AS least_steps",
                "parent AS next",
                "false AS dangling",
                "false AS looped",
            )
        ]
        while True:
            observation = Observation()
            counts = expr("count_if(next IS NOT NULL AND NOT looped) AS open"), expr(
                "count_if(looped) AS looped"
            )
            self._passes.append(
                materialize(
                    _extend_walks(self._passes[-1]).observe(observation, *counts),
                    "walks",
                )
            )
            if not observation.get["open"]:
                break
        self.has_cycles = observation.get["looped"] > 0

    def ends(self) -> DataFrame:
        """Return the ``root`` and ``depth`` of each ``node``, both null if its walk enters a cycle.

        ``dangling`` is true if the root references a parent that has no row.
        """
        return self._passes[-1].selectExpr(
            "node",
            "if(looped, NULL, last) AS root",
            "int(if(looped, NULL, steps)) AS depth",
            "dangling",
        )

    def cycles(self) -> DataFrame:
        """Return each ``node`` on a cycle, the cycle's minimum node (``cycle``), and the distance to it (``place``)."""
        # After the final pass, every cyclic walk points into its cycle, and the members' own walks cover all of it.
        cyclic_walks = self._passes[-1].filter("looped")
        members = cyclic_walks.selectExpr("next AS node").distinct()
        return cyclic_walks.join(members, "node", "left_semi").selectExpr(
            "node", "least AS cycle", "least_steps AS place"
        )

    def count_descendants(self, node_tags: DataFrame) -> DataFrame:
        """Count the descendants of each ``node`` by ``tag``, excluding the node itself.

        ``node_tags`` holds distinct pairs of ``node`` and a non-null ``tag``. The result has ``descendants``
        and ``max_hops``, the distance from the farthest descendant. Pairs with no descendants may be omitted.
        """
        cycles = materialize(self.cycles(), "cycles") if self.has_cycles else None

        def get_jump_pointers(walks: DataFrame) -> DataFrame:
            # Stop propagating at the first cycle member to avoid double counting.
            active_walks = walks.filter("next IS NOT NULL")
            if cycles is not None:
                active_walks = active_walks.join(
                    cycles.selectExpr("node AS last"), "last", "left_anti"
                )
            return active_walks.select("node", "next")

        counts = node_tags.join(get_jump_pointers(self._passes[0]), "node").selectExpr(
            "next AS node", "tag", "1L AS descendants", "1L AS max_hops"
        )
        for power, walks in enumerate(self._passes[:-1]):
            counts = _propagate_to_ancestors(
                _aggregate_descendant_counts(counts),
                get_jump_pointers(walks),
                _JUMP_FACTOR**power,
            )
        if cycles is None:
            return _aggregate_descendant_counts(counts)
        tree_counts = materialize(_aggregate_descendant_counts(counts), "descendants")
        return tree_counts.join(cycles, "node", "left_anti").unionByName(
            _count_cycle_descendants(cycles, tree_counts, node_tags)
        )


def _extend_walks(walks: DataFrame) -> DataFrame:
    """Run one pointer-jumping pass, concatenating up to ``_JUMP_FACTOR`` consecutive walks."""
    successors = walks.selectExpr("node AS via", "struct(*) AS far")
    extended = walks
    for _ in range(_JUMP_FACTOR - 1):
        # Join finished walks on their own node and ignore the match; null join keys would all go to one task.
        keyed = extended.selectExpr("*", "coalesce(next, node) AS via")
        joined = keyed.join(successors, "via", "left").selectExpr(
            *walks.columns, "if(next IS NULL, NULL, far) AS far"
        )
        extended = joined.selectExpr(
            "node",
            "coalesce(far.last, last) AS last",
            "steps + coalesce(1 + far.steps, 0) AS steps",
            "least(least, far.least) AS least",
            "if(far.least < least, steps + 1 + far.least_steps, least_steps) AS least_steps",
            "far.next",
            "if(next IS NULL, dangling, coalesce(far.dangling, true)) AS dangling",
            # If two segments share a minimum node, it was visited twice, which indicates a cycle.
            "(looped OR far.looped OR far.least = least) IS TRUE AS looped",
        )
    return extended


def _propagate_to_ancestors(
    counts: DataFrame, jump_pointers: DataFrame, jump_length: int
) -> DataFrame:
    """Propagate each node's counts of descendants within ``jump_length`` hops to its ancestors.

    The counts go to the ancestors 1 to ``_JUMP_FACTOR - 1`` jumps away. Each node also retains its own counts.
    """
    ancestors = jump_pointers.toDF("node", "up_1")
    for jump in range(2, _JUMP_FACTOR):
        next_ancestors = jump_pointers.toDF("via", f"up_{jump}")
        ancestors = ancestors.join(
            next_ancestors, expr(f"via = up_{jump - 1}"), "left"
        ).drop("via")
    ancestor_exprs = ", ".join(
        f"up_{jump}, {jump * jump_length}L" for jump in range(1, _JUMP_FACTOR)
    )
    return (
        counts.join(ancestors, "node", "left")
        .selectExpr(
            f"stack({_JUMP_FACTOR}, node, 0L, {ancestor_exprs}) AS (receiver, hops)",
            "tag",
            "descendants",
            "max_hops",
        )
        .filter("receiver IS NOT NULL")
        .selectExpr(
            "receiver AS node", "tag", "descendants", "max_hops + hops AS max_hops"
        )
    )


def _aggregate_descendant_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("node", "tag").agg(
        expr("sum(descendants) AS descendants"), expr("max(max_hops) AS max_hops")
    )


def _count_cycle_descendants(
    cycles: DataFrame, tree_counts: DataFrame, node_tags: DataFrame
) -> DataFrame:
    """Count the descendants of cycle members from the counts of the tree rooted at each member.

    Every node in those trees reaches every member. The distance between two members is the difference of
    their ``place`` values, plus the cycle length if the path wraps past the minimum node.
    """
    self_counts = node_tags.selectExpr(
        "node", "tag", "0L AS descendants", "0L AS max_hops", "1L AS marked"
    )
    member_counts = (
        tree_counts.selectExpr("*", "0L AS marked")
        .unionByName(self_counts)
        .join(cycles, "node")
    )
    member_tag_pairs = cycles.join(
        member_counts.select("cycle", "tag").distinct(), "cycle"
    )
    member_totals = (
        member_counts.unionByName(member_tag_pairs, allowMissingColumns=True)
        .groupBy("cycle", "tag", "node", "place")
        .agg(
            expr("sum(descendants + marked) AS held"),
            expr("coalesce(sum(marked), 0) AS marked"),
            expr("max(max_hops) + place AS reach"),
        )
    )
    cycle_aggregates = ordered_scan(
        materialize(member_totals, "cycles"),
        ["cycle", "tag"],
        ["place"],
        all_held=Measure("sum", "held", Span.WHOLE),
        length=Measure("sum", "1L", Span.WHOLE),
        direct=Measure("max", "reach", Span.WHOLE),
        wrapping=Measure("max", "reach", Span.BEFORE),
    )
    return cycle_aggregates.selectExpr(
        "node",
        "tag",
        "all_held - marked AS descendants",
        "greatest(direct, wrapping + length) - place AS max_hops",
    )


def find_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its component's minimum node (``leader``), given edges (``one``, ``other``).

    Each pass links every node to its minimum neighbour, if smaller, and contracts the resulting trees to their
    roots. The number of nodes that still have an edge halves at least every second pass.
    """
    components = nodes.selectExpr("*", "node AS leader")
    while True:
        observation = Observation()
        active_edges = edges.filter("one != other").selectExpr(
            "greatest(one, other) AS one", "least(one, other) AS other"
        )
        edges = materialize(
            active_edges.distinct().observe(observation, expr("count(*) AS edges")),
            "edges",
        )
        if not observation.get["edges"]:
            return components
        parent_candidates = edges.selectExpr(
            "stack(2, one, other, other, NULL) AS (node, parent)"
        )
        roots = AncestorTraversal(
            materialize(
                parent_candidates.groupBy("node").agg(F.min("parent").alias("parent")),
                "links",
            )
        ).ends()
        components = _replace_with_root(components, "leader", roots)
        edges = _replace_with_root(
            _replace_with_root(edges, "one", roots), "other", roots
        )


def _replace_with_root(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.selectExpr(f"node AS {column}", "root"), column, "left")
    return joined.withColumn(column, coalesce("root", column)).select(*df.columns)

"""The skill co-occurrence graph, its connected components and PageRank.

Nodes are canonical skill names. Two names are joined when at least `min_ids`
distinct vacancy ids list both in the same row's skills array; the edge weight is
that number of ids. Pairs are formed inside each row's array only (their number is
bounded by the array length squared), then reduced to distinct (vacancy, pair)
before counting, so a pair seen on many vacancies is counted by a partially
aggregated group-by rather than gathered in one place.

Both graph algorithms iterate with DataFrame joins and aggregations. Every
iteration's result is checkpointed to the shared folder (spark.checkpoint.dir),
which cuts the lineage so that a lost executor costs one iteration, not the chain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.functions.skills import canonical_skill
from jobpulse.operators import repeats

MIN_IDS = 5


def _pairs(items: F.Column, key) -> F.Column:
    """Every (a, b) with a before b from a sorted array without repeats."""
    return F.flatten(
        F.transform(
            items,
            lambda x, i: F.transform(
                F.slice(items, i + 2, F.greatest(F.size(items) - i - 1, F.lit(0))),
                lambda y: F.struct(key(x).alias("a"), key(y).alias("b")),
            ),
        )
    )


def skill_edges(vacancies: DataFrame, min_ids: int = MIN_IDS) -> DataFrame:
    """Undirected weighted edges (a, b, w) with a < b."""
    names = F.array_distinct(
        F.filter(F.transform("skills", lambda s: canonical_skill(s)), lambda s: s.isNotNull())
    )
    rows = vacancies.where(F.col("vacancy_id").isNotNull()).select("vacancy_id", F.array_sort(names).alias("names"))
    # exact re-scrapes repeat the same array: their pairs are formed once
    alone, several = repeats.apart(listed := rows.where(F.size("names") >= 2), repeats.repeated(listed, "vacancy_id"))
    arrays = alone.select(F.array("names").alias("arrays")).unionByName(several.groupBy("vacancy_id").agg(F.collect_set("names").alias("arrays")).select("arrays"))
    # the pairs of a single array are distinct; comparing those of several takes the square of their number
    formed = F.flatten(F.transform("arrays", lambda names: _pairs(names, lambda x: x)))
    pairs = F.when(F.size("arrays") == 1, formed).otherwise(F.array_distinct(formed))
    return arrays.select(F.explode(pairs).alias("p")).select("p.a", "p.b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("w")).where(F.col("w") >= min_ids)


def _both_directions(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), "w").unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"), "w")
    )


def nodes_of(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("node")).union(edges.select(F.col("b").alias("node"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component, size): component is the smallest node name in the node's
    connected component.

    Every round takes the smallest label among a node and its neighbours, and then the
    label of that label, so the rounds grow with the logarithm of the longest chain.
    It ends when no label changes.
    """
    links = _both_directions(edges).select("src", "dst").checkpoint()
    labels = links.groupBy(F.col("src").alias("node")).agg(F.least(F.first("src"), F.min("dst")).alias("label")).checkpoint()
    changed = True
    while changed:
        offered = links.join(labels, links.dst == labels.node).select(F.col("src").alias("node"), "label")
        nearest = labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("_near"))
        further = labels.select(F.col("node").alias("_near"), F.col("label").alias("_far"))
        updated = nearest.join(further, "_near").select("node", F.least("_near", "_far").alias("label")).checkpoint()
        changed = not updated.join(labels.withColumnRenamed("label", "_old"), "node").where("label <> _old").isEmpty()
        labels = updated
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("skill"), F.col("label").alias("component"), "size"
    )


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    block: int = 10,
) -> DataFrame:
    """(node, pagerank) of the weighted undirected graph, by power iteration.

    Iterations run in blocks of `block`: a block is one lazily chained plan, its
    result is checkpointed, and iteration stops once the L1 distance between two
    consecutive block results (an upper bound on the last step's change) is below
    `tolerance`. Ranks sum to 1; every node has an edge, so no rank leaks.
    """
    both = _both_directions(edges).checkpoint()
    out_weight = both.groupBy("src").agg(F.sum("w").alias("_out"))
    transition = (
        both.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p")).checkpoint()
    )
    nodes = both.select(F.col("src").alias("node")).distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("skill"), F.lit(0.0).alias("pagerank"))
    base = (1.0 - damping) / n
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank")).checkpoint()
    while True:
        step = ranks
        for _ in range(block):
            flow = (
                transition.join(step, transition.src == step.node)
                .groupBy("dst")
                .agg(F.sum(F.col("p") * F.col("rank")).alias("_in"))
            )
            step = nodes.join(flow, nodes.node == flow.dst, "left").select(
                "node", (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank")
            )
        step = step.checkpoint()
        delta = (
            step.join(ranks.withColumnRenamed("rank", "_prev"), "node")
            .agg(F.sum(F.abs(F.col("rank") - F.col("_prev"))))
            .first()[0]
        )
        ranks = step
        if delta is not None and delta < tolerance:
            break
    return ranks.select(F.col("node").alias("skill"), F.col("rank").alias("pagerank"))

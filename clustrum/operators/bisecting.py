"""Top-down (bisecting) k-means as Spark aggregations.

The tree starts with one node holding every row.  At each level the
largest divisible leaves are split in two at once, until there are k
leaves.  Every split is a two-centre Lloyd run started from the node's
rows with the least and greatest first feature (ties to the lowest key),
and all splits of a level share each pass over the data: rows descend the
current tree through a generated expression, and one
``groupBy(node, child)`` aggregation returns every node's partial sums.
Children are ordered lexicographically (left = smaller), and leaves are
numbered in the lexicographic order of their centres.

With k = 2 the tree is a single split and the two leaves are exactly the
two-centre k-means solution from the same start.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clustrum.functions.columns import nearest_center
from clustrum.operators.kmeans import MAX_ITER, TOLERANCE, CentroidModel, _moved


@dataclass
class BisectingTree:
    features: list[str]
    centers: dict[int, list[float]] = field(default_factory=dict)
    sizes: dict[int, int] = field(default_factory=dict)
    children: dict[int, tuple[int, int]] = field(default_factory=dict)

    @property
    def leaves(self) -> list[int]:
        return sorted((n for n in self.centers if n not in self.children),
                      key=lambda n: self.centers[n])

    def leaf_id(self) -> dict[int, int]:
        return {n: i for i, n in enumerate(self.leaves)}

    def node_expr(self, features: Sequence[str] | None = None, node: int = 1):
        """The leaf a row reaches by descending the tree from ``node``."""
        feats = features or self.features
        if node not in self.children:
            return F.lit(node)
        left, right = self.children[node]
        c, _ = nearest_center(feats, [self.centers[left], self.centers[right]])
        return F.when(c == 0, self.node_expr(feats, left)).otherwise(self.node_expr(feats, right))

    def assign(self, df: DataFrame, cluster_col: str = "cluster",
               features: Sequence[str] | None = None) -> DataFrame:
        """Add the leaf id (0..leaves-1) reached by descending the tree."""
        ids = self.leaf_id()
        expr = self.node_expr(features)
        pairs = []
        for node, i in ids.items():
            pairs += [F.lit(node), F.lit(i)]
        mapping = F.create_map(*pairs)
        return df.withColumn(cluster_col, F.element_at(mapping, expr).cast("int"))

    def leaf_model(self) -> CentroidModel:
        leaves = self.leaves
        return CentroidModel(self.features, [self.centers[n] for n in leaves],
                             sizes_at_fit=[self.sizes[n] for n in leaves])

    def nodes_frame(self, spark: SparkSession) -> DataFrame:
        parent = {c: p for p, cs in self.children.items() for c in cs}
        ids = self.leaf_id()
        rows = []
        for n in sorted(self.centers):
            depth = n.bit_length() - 1
            rows.append((n, parent.get(n), depth, int(self.sizes[n]), ids.get(n),
                         [float(v) for v in self.centers[n]]))
        schema = T.StructType([
            T.StructField("node", T.IntegerType(), False),
            T.StructField("parent", T.IntegerType(), True),
            T.StructField("depth", T.IntegerType(), False),
            T.StructField("size", T.LongType(), False),
            T.StructField("leaf", T.IntegerType(), True),
            T.StructField("center", T.ArrayType(T.DoubleType(), False), False)])
        return spark.createDataFrame(rows, schema)


def _node_starts(df: DataFrame, node: str, features: Sequence[str], key: str, nodes):
    """Two start centres per node; none for a node whose rows are all equal."""
    first = F.col(features[0])
    vec = F.array(*[F.col(f) for f in features])
    rows = (df.where(F.col(node).isin(list(nodes))).groupBy(node).agg(
        F.min(F.struct(first.alias("f"), F.col(key).alias("k"), vec.alias("v"))).alias("lo"),
        F.max(F.struct(first.alias("f"), (-F.col(key)).alias("k"), vec.alias("v"))).alias("hi"),
        (F.min(vec) == F.max(vec)).alias("equal"))
        .collect())
    return {r[node]: sorted([list(r["lo"]["v"]), list(r["hi"]["v"])]) for r in rows if not r["equal"]}


def _split_nodes(df: DataFrame, node: str, features: Sequence[str], starts: dict,
                 max_iter: int, tol: float):
    """Two-centre Lloyd runs for several nodes, sharing each pass over the data."""
    centers = {n: [list(c) for c in cs] for n, cs in starts.items()}
    sizes = {n: [0, 0] for n in centers}
    active = set(centers)
    for _ in range(max_iter):
        if not active:
            break
        child = None
        for n in sorted(active):
            c, _ = nearest_center(features, centers[n])
            child = F.when(F.col(node) == n, c) if child is None else child.when(F.col(node) == n, c)
        aggs = [F.count(F.lit(1)).alias("m")] + [F.sum(F.col(f)).alias(f"s{i}")
                                                 for i, f in enumerate(features)]
        rows = (df.where(F.col(node).isin(sorted(active)))
                .select(F.col(node).alias("_node"), child.alias("_child"), *features)
                .groupBy("_node", "_child").agg(*aggs).collect())
        got = {(r["_node"], r["_child"]): (r["m"], [r[f"s{i}"] for i in range(len(features))])
               for r in rows}
        for n in sorted(active):
            new, sz = [], []
            for j in range(2):
                m, s = got.get((n, j), (0, None))
                sz.append(m)
                new.append([v / m for v in s] if m else centers[n][j])
            moved = _moved(centers[n], new, tol)
            order = sorted(range(2), key=lambda j: new[j])
            centers[n] = [new[j] for j in order]
            sizes[n] = [sz[j] for j in order]
            if not moved:
                active.discard(n)
    if active:
        raise RuntimeError(f"bisecting split did not converge in {max_iter} iterations")
    return centers, sizes


def fit_bisecting(df: DataFrame, features: Sequence[str], key: str = "id", k: int = 2,
                  min_divisible: int = 2, max_iter: int = MAX_ITER,
                  tol: float = TOLERANCE) -> BisectingTree:
    features = list(features)
    data = df.select(key, *features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        root = data.agg(F.count(F.lit(1)).alias("n"),
                        *[F.avg(F.col(f)).alias(f"m{i}") for i, f in enumerate(features)]).first()
        if not root["n"]:
            raise ValueError("cannot fit a tree: no rows")
        tree = BisectingTree(features, {1: [root[f"m{i}"] for i in range(len(features))]},
                             {1: root["n"]})
        blocked: set[int] = set()
        while len(tree.leaves) < k:
            divisible = sorted((n for n in tree.leaves
                                if tree.sizes[n] >= min_divisible and n not in blocked),
                               key=lambda n: (-tree.sizes[n], n))
            if not divisible:
                break
            chosen = divisible[:k - len(tree.leaves)]
            with_node = data.withColumn("_node", tree.node_expr())
            starts = _node_starts(with_node, "_node", features, key, chosen)
            blocked.update(n for n in chosen if n not in starts)
            chosen = [n for n in chosen if n not in blocked]
            if not chosen:
                continue
            centers, sizes = _split_nodes(with_node, "_node", features,
                                          {n: starts[n] for n in chosen}, max_iter, tol)
            for n in chosen:
                left, right = 2 * n, 2 * n + 1
                tree.children[n] = (left, right)
                tree.centers[left], tree.centers[right] = centers[n]
                tree.sizes[left], tree.sizes[right] = sizes[n]
        return tree
    finally:
        data.unpersist()

"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) fitted and applied with Spark.

Spark ML has no isolation forest, so the forest is grown with the pandas function API:

1. Sampling.  Each row gets a seeded hash of its key.  The rows with the smallest hashes
   form a pool of at most ``n_trees * sample_size`` rows (a bounded top-k, however large
   the table), ordered by (hash, key), so the forest does not depend on partitioning or
   row order.
2. Fitting.  The pool (bounded, about a megabyte) is broadcast and ``mapInPandas`` over the
   tree ids grows the trees on executors: each tree draws ``sample_size`` pool rows with a
   generator seeded by (seed, tree), then splits on a random non-constant feature at a
   uniform point between its minimum and maximum, depth limit ``ceil(log2(sample_size))``.
3. Scoring.  The forest (at most ``n_trees * (2 * sample_size - 1)`` nodes) is broadcast
   and every row is scored in Arrow batches with ``mapInPandas``:
   ``score = 2 ** (-mean(h) / c(m))`` with ``h`` the leaf depth plus ``c(leaf size)``.
4. Flagging.  Scores strictly above the ``1 - contamination`` quantile are anomalies; the
   quantile comes from ``percentile_approx``, a bounded sketch.

The random streams differ from other implementations, so flagged rows need not be the
same as another library's; the seed fixes the result.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

# The tree-growing and scoring functions run in Python workers.  Pickling this module's
# functions by value lets executors run them with only NumPy and pandas installed, even
# where the package itself was not shipped.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EULER_GAMMA = 0.5772156649
_HASH_SPACE = float(2**53)

NODE_SCHEMA = (
    "tree int, node int, feature int, threshold double, left int, right int, size long"
)


@dataclass(frozen=True)
class ForestParams:
    """Forest size, rows per tree, seed and the share of rows to flag."""

    n_trees: int = 100
    sample_size: int = 256
    seed: int = 42
    contamination: float = 0.05
    quantile_accuracy: int = 100_000


def average_path_length(k: np.ndarray | float) -> np.ndarray:
    """c(k): mean path length of an unsuccessful search in a binary tree of k points."""
    k = np.asarray(k, dtype=float)
    out = np.zeros_like(k)
    big = k > 1
    out[big] = 2.0 * (np.log(k[big] - 1.0) + EULER_GAMMA) - 2.0 * (k[big] - 1.0) / k[big]
    return out


def _unit_hash(*cols) -> Column:
    """A deterministic value in [0, 1) from a seeded 64-bit hash of the given columns."""
    return F.pmod(F.xxhash64(*cols), F.lit(2**53).cast("long")).cast("double") / F.lit(_HASH_SPACE)


def numeric_features(df: DataFrame, key: str) -> list[str]:
    """Every numeric column of ``df``, identifiers included."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def _feature_frame(df: DataFrame, key: str, features: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"_x{i}") for i, c in enumerate(features)]
    return df.select(F.col(key).alias("_key"), *cols, *[F.col(c) for c in carry])


def _grow_tree(x: np.ndarray, rng: np.random.Generator, depth_limit: int) -> list[tuple]:
    """Nodes (node, feature, threshold, left, right, size) of one isolation tree, root first."""
    nodes: list[list] = []
    stack = [(np.arange(x.shape[0]), 0, -1, 0)]
    while stack:
        rows, depth, parent, side = stack.pop()
        node_id = len(nodes)
        nodes.append([node_id, -1, 0.0, -1, -1, int(rows.size)])
        if parent >= 0:
            nodes[parent][3 + side] = node_id
        if depth >= depth_limit or rows.size <= 1:
            continue
        sub = x[rows]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if candidates.size == 0:
            continue
        feature = int(candidates[rng.integers(candidates.size)])
        threshold = float(rng.uniform(lo[feature], hi[feature]))
        go_left = sub[:, feature] < threshold
        nodes[node_id][1] = feature
        nodes[node_id][2] = threshold
        stack.append((rows[~go_left], depth + 1, node_id, 1))
        stack.append((rows[go_left], depth + 1, node_id, 0))
    return [tuple(n) for n in nodes]


def fit_forest(df: DataFrame, key: str, features: Sequence[str], params: ForestParams = ForestParams()
               ) -> tuple[pd.DataFrame, int]:
    """Grow the forest on executors; returns (node table, rows per tree).

    The node table is small (bounded by trees x nodes per tree) and is collected to be
    broadcast for scoring.
    """
    return _fit_features(_feature_frame(df, key, features), features, params)


def _fit_features(feats: DataFrame, features: Sequence[str], params: ForestParams) -> tuple[pd.DataFrame, int]:
    n = feats.count()
    m = min(params.sample_size, n)
    if m < 2:
        return pd.DataFrame(columns=["tree", "node", "feature", "threshold", "left", "right", "size"]), m
    pool_size = min(n, params.n_trees * m)
    keep = min(1.0, 1.5 * pool_size / n + 64.0 / n)
    return _grow_from_pool(feats, features, params, m, pool_size, keep), m


def _grow_from_pool(feats: DataFrame, features: Sequence[str], params: ForestParams, m: int,
                    pool_size: int, keep: float) -> pd.DataFrame:
    """Draw the pool (hash below ``keep``, smallest ``pool_size`` hashes) and grow the trees.

    The pool is at most ``n_trees * sample_size`` rows however large the input, so it is
    broadcast; the trees are then grown in parallel on executors, one task per slice of
    tree ids, each tree drawing its rows from the pool with a generator seeded by
    (seed, tree).  The pool is ordered by (hash, key), so the forest does not depend on
    partitioning.
    """
    hashed = feats.withColumn("_u", _unit_hash(F.lit(params.seed), F.col("_key")))
    pool_pdf = hashed.filter(F.col("_u") < F.lit(keep)).orderBy("_u", "_key").limit(pool_size).toPandas()
    if len(pool_pdf) < pool_size and keep < 1.0:
        # The hash cut kept too few rows (vanishingly rare): take the smallest hashes of all rows.
        pool_pdf = hashed.orderBy("_u", "_key").limit(pool_size).toPandas()
    n_features = len(features)
    pool = pool_pdf[[f"_x{i}" for i in range(n_features)]].to_numpy(dtype=float)
    spark = feats.sparkSession
    shared = spark.sparkContext.broadcast(pool)
    depth_limit = int(math.ceil(math.log2(m)))
    seed = params.seed

    def grow(batches):
        x_all = shared.value
        for batch in batches:
            frames = []
            for tree in batch["tree"].tolist():
                rng = np.random.default_rng([seed, int(tree)])
                rows = rng.choice(x_all.shape[0], size=min(m, x_all.shape[0]), replace=False)
                nodes = _grow_tree(x_all[np.sort(rows)], rng, depth_limit)
                out = pd.DataFrame(nodes, columns=["node", "feature", "threshold", "left", "right", "size"])
                out.insert(0, "tree", int(tree))
                frames.append(out)
            if frames:
                yield pd.concat(frames, ignore_index=True)

    slices = max(1, min(params.n_trees, spark.sparkContext.defaultParallelism))
    trees = spark.range(params.n_trees).select(F.col("id").cast("int").alias("tree")).repartition(slices)
    node_table = trees.mapInPandas(grow, NODE_SCHEMA).toPandas().sort_values(["tree", "node"])
    shared.unpersist()
    return node_table


def _forest_arrays(node_table: pd.DataFrame, n_trees: int) -> dict[str, np.ndarray]:
    width = int(node_table["node"].max()) + 1 if len(node_table) else 1
    arrays = {
        "feature": np.full((n_trees, width), -1, dtype=np.int64),
        "threshold": np.zeros((n_trees, width)),
        "left": np.full((n_trees, width), -1, dtype=np.int64),
        "right": np.full((n_trees, width), -1, dtype=np.int64),
        "size": np.ones((n_trees, width)),
    }
    t, nd = node_table["tree"].to_numpy(), node_table["node"].to_numpy()
    for name in arrays:
        arrays[name][t, nd] = node_table[name].to_numpy()
    return arrays


def path_lengths(x: np.ndarray, arrays: dict[str, np.ndarray]) -> np.ndarray:
    """Mean adjusted path length of each row of ``x`` over all trees (vectorized per level)."""
    n_trees = arrays["feature"].shape[0]
    total = np.zeros(x.shape[0])
    rows = np.arange(x.shape[0])
    for t in range(n_trees):
        feature, threshold = arrays["feature"][t], arrays["threshold"][t]
        left, right, size = arrays["left"][t], arrays["right"][t], arrays["size"][t]
        node = np.zeros(x.shape[0], dtype=np.int64)
        depth = np.zeros(x.shape[0])
        active = feature[node] >= 0
        while active.any():
            f = feature[node[active]]
            go_left = x[rows[active], f] < threshold[node[active]]
            node[active] = np.where(go_left, left[node[active]], right[node[active]])
            depth[active] += 1
            active = feature[node] >= 0
        total += depth + average_path_length(size[node])
    return total / n_trees


def score_rows(df: DataFrame, key: str, features: Sequence[str], node_table: pd.DataFrame, m: int,
               params: ForestParams = ForestParams(), carry: Sequence[str] = ()) -> DataFrame:
    """(key, score, *carry) for every row, scored in Arrow batches against the broadcast forest.

    ``carry`` columns pass through unchanged, so a stream can keep identifiers beside the
    score without joining back.
    """
    carried = [f"{c} {df.schema[c].dataType.simpleString()}" for c in carry]
    return _score_features(_feature_frame(df, key, features, carry), key, df.schema[key].dataType.simpleString(),
                           len(features), node_table, m, params, tuple(carry), carried)


def _score_features(feats: DataFrame, key: str, key_type: str, n_features: int, node_table: pd.DataFrame, m: int,
                    params: ForestParams, carry: tuple[str, ...] = (), carried: Sequence[str] = ()) -> DataFrame:
    schema = ", ".join([f"{key} {key_type}", "score double", *carried])
    if m < 2:
        return feats.select(F.col("_key").alias(key), F.lit(1.0).alias("score"), *carry)
    forest = feats.sparkSession.sparkContext.broadcast(_forest_arrays(node_table, params.n_trees))
    norm = float(average_path_length(np.array([m], dtype=float))[0])

    def score(batches):
        arrays = forest.value
        for pdf in batches:
            x = pdf[[f"_x{i}" for i in range(n_features)]].to_numpy(dtype=float)
            h = path_lengths(x, arrays)
            out = pd.DataFrame({key: pdf["_key"], "score": np.power(2.0, -h / norm)})
            for name in carry:
                out[name] = pdf[name]
            yield out

    return feats.mapInPandas(score, schema)


@dataclass(frozen=True)
class FittedForest:
    """A fitted forest: its node table, rows per tree, features and anomaly cut-off."""

    node_table: pd.DataFrame
    rows_per_tree: int
    features: tuple[str, ...]
    cut: float | None
    params: ForestParams


def exact_quantile(df: DataFrame, value: str, share: float, accuracy: int) -> float | None:
    """The quantile with linear interpolation between neighbouring values; None without values.

    A sketch, whose rank error is at most 1 / accuracy, brackets the wanted rank; rows below the
    bracket are counted and only the few distinct values inside it are ranked on the driver.
    """
    margin = 2.0 / accuracy
    bracket = F.percentile_approx(value, F.array(F.lit(max(0.0, share - margin)), F.lit(min(1.0, share + margin))), accuracy)
    n, bounds = df.agg(F.count(value), bracket).first()
    if not n:
        return None
    low, high = bounds
    below = df.where(F.col(value) < low).count()
    inside = df.where(F.col(value).between(low, high)).groupBy(value).count().collect()
    values = np.array(sorted((r[value], r["count"]) for r in inside))
    last_rank = below + np.cumsum(values[:, 1]) - 1
    position = share * (n - 1)
    first, second = (values[np.searchsorted(last_rank, rank), 0] for rank in (np.floor(position), min(np.ceil(position), last_rank[-1])))
    return float(first + (second - first) * (position - np.floor(position)))


def fit_and_score(df: DataFrame, key: str, features: Sequence[str] | None = None,
                  params: ForestParams = ForestParams()) -> tuple[FittedForest, DataFrame]:
    """Fit a forest to ``df`` and score its rows: (fitted forest, checkpointed (key, score)).

    ``features`` defaults to every numeric column; NULLs count as 0.  Scores are written
    once to the checkpoint folder; the cut-off is their exact ``1 - contamination``
    quantile (None with fewer than two rows, when nothing is flagged).
    """
    features = tuple(features) if features is not None else tuple(numeric_features(df, key))
    if not features:
        raise ValueError("isolation forest needs at least one numeric column")
    # The narrow feature table is written once, so the row count, the sampling pool and the
    # scoring pass all read it instead of recomputing the input.
    feats = _feature_frame(df, key, features).checkpoint(eager=True)
    node_table, m = _fit_features(feats, features, params)
    scored = _score_features(feats, key, df.schema[key].dataType.simpleString(), len(features), node_table, m,
                             params).checkpoint(eager=True)
    cut = None
    if m >= 2:
        cut = exact_quantile(scored, "score", 1.0 - params.contamination, params.quantile_accuracy)
    return FittedForest(node_table, m, features, cut, params), scored


def flag(scored: DataFrame, forest: FittedForest) -> DataFrame:
    """Add ``is_anomaly``: score strictly above the forest's cut-off (never when there is none)."""
    if forest.cut is None:
        return scored.withColumn("is_anomaly", F.lit(False))
    return scored.withColumn("is_anomaly", F.col("score") > F.lit(forest.cut))


def isolation_forest(df: DataFrame, key: str, features: Sequence[str] | None = None,
                     params: ForestParams = ForestParams()) -> DataFrame:
    """(key, score, is_anomaly) for every row of ``df``; see :func:`fit_and_score`."""
    forest, scored = fit_and_score(df, key, features, params)
    return flag(scored, forest)

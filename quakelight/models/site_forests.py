"""Per-site random forests, trained together with one Spark job per tree level.

MLlib fits one model per job, so it would need a separate job for every site. Here each node is a row that holds the
indices of its samples. At each level, the splittable nodes are grouped into sub-forests of bounded size (the ``grove``
column), and each sub-forest is cogrouped with one copy of its site's samples to find the splits. This avoids shuffling
features per tree, and the number of jobs depends only on the tree depth.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from quakelight.domain import DAY_KEY, SITE_KEY
from quakelight.functions.columns import (
    with_columns,
    with_columns_once,
    aggregate_by,
    string_array,
)
from quakelight.functions.numbers import double
from quakelight.models.gini import (
    BOOTSTRAP_COUNT_BITS,
    SPLIT_NODE_SCHEMA,
    find_best_splits,
)
from quakelight.models.recipes import Recipe
from quakelight.models.scaling import ZERO_VARIANCE_TOLERANCE
from quakelight.operators.series import (
    FRAME_PRECEDING,
    FRAME_UNBOUNDED,
    RunningAggregate,
    make_daily_series,
    add_running_aggregates,
)
from quakelight.sources.scratch import materialize

# Target sub-forest size, measured as samples times trees. A single tree may exceed it.
GROVE_DRAWS = 60_000

_SUBFOREST_KEYS = [*SITE_KEY, "grove"]
_TREE_KEYS = [*SITE_KEY, "tree"]
_NODE_KEYS = [*_TREE_KEYS, "node"]
_INHERITED_COLUMNS = [*_SUBFOREST_KEYS, "tree", "positive_share", "n_features"]
_SPLIT_SPARK_SCHEMA = from_arrow_schema(SPLIT_NODE_SCHEMA)
_SCALED_FEATURES_EXPR = (
    "transform(features, (value, at) -> float((value - center[at]) / spread[at]))"
)

# Bootstrap counts follow a Poisson(1) distribution; entry k is the probability of drawing a sample at most k times.
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(8)))


def fit_site_scalings(samples: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Return the ``feature_names``, mean (``center``) and standard deviation (``spread``) per site with both classes."""
    moments_df = aggregate_by(
        samples.selectExpr(*SITE_KEY, "label", "posexplode(features) AS (at, value)"),
        [*SITE_KEY, "at"],
        center="avg(value)",
        deviation="stddev_pop(value)",
        positive_share="avg(label)",
    )
    spread_expr = f"IF(deviation <= {double(ZERO_VARIANCE_TOLERANCE)} * greatest(abs(center), 1), 1D, deviation) AS spread"
    site_params_df = aggregate_by(
        moments_df.where("positive_share > 0 AND positive_share < 1"),
        [*SITE_KEY, "positive_share"],
        inputs=f"sort_array(collect_list(struct(at, center, {spread_expr})))",
    )
    return site_params_df.selectExpr(
        *SITE_KEY,
        "positive_share",
        f"{string_array(feature_names)} AS feature_names",
        "inputs.center",
        "inputs.spread",
    )


def fit_site_forests(
    samples: DataFrame, scalings: DataFrame, recipe: Recipe
) -> DataFrame:
    """Fit a class-balanced forest on each site's daily samples, returning one row per site, ``tree`` and ``node``.

    The root is node 1. Node n routes a sample to 2n if its scaled ``feature`` is at most the ``threshold``, otherwise
    to 2n + 1. A leaf has a null ``feature``, and its ``vote`` is the weighted fraction of positive samples.
    """
    indexed_df = materialize(_index_scaled_samples(samples, scalings, recipe))
    replicated_df = with_columns(
        indexed_df, grove="explode(sequence(1, n_groves))"
    ).select(*_SUBFOREST_KEYS, "at", "features", "label", "positive_share")
    nodes_df, level_dfs = materialize(_build_root_nodes(indexed_df, recipe)), []
    is_splittable = f"least(positive, negative) > 0 AND n >= {2 * recipe.min_leaf}"
    random_feature_expr = f"attempt -> int(pmod(xxhash64({recipe.seed}, tree, node, attempt), n_features))"

    def split_nodes(splittable_nodes: pa.Table, site_samples: pa.Table) -> pa.Table:
        return find_best_splits(splittable_nodes, site_samples, recipe.min_leaf)

    for _ in range(recipe.depth):
        candidates_df = with_columns(
            nodes_df.where(is_splittable),
            tried=f"transform(sequence(1, int(sqrt(n_features))), {random_feature_expr})",
        )
        if candidates_df.isEmpty():
            break
        splits_df = materialize(
            candidates_df.groupBy(*_SUBFOREST_KEYS)
            .cogroup(replicated_df.groupBy(*_SUBFOREST_KEYS))
            .applyInArrow(split_nodes, _SPLIT_SPARK_SCHEMA)
        )
        level_dfs += [_as_leaves(nodes_df.where(f"NOT ({is_splittable})")), splits_df]
        nodes_df = _build_child_nodes(splits_df.where("feature IS NOT NULL"))
    vote_expr = "positive / positive_share / (positive / positive_share + negative / (1 - positive_share)) AS vote"
    output_dfs = [
        level_df.selectExpr(*_NODE_KEYS, "feature", "threshold", vote_expr)
        for level_df in (*level_dfs, _as_leaves(nodes_df))
    ]
    return reduce(DataFrame.unionByName, output_dfs)


def _index_scaled_samples(
    samples: DataFrame, scalings: DataFrame, recipe: Recipe
) -> DataFrame:
    """Scale the samples and add their per-site index (``at``) and the site's sub-forest count (``n_groves``)."""
    scaled_df = samples.join(scalings, list(SITE_KEY)).selectExpr(
        *DAY_KEY, f"{_SCALED_FEATURES_EXPR} AS features", "label", "positive_share"
    )
    indexed_df = add_running_aggregates(
        scaled_df,
        make_daily_series(),
        at=RunningAggregate("sum", "1", FRAME_PRECEDING),
        _n=RunningAggregate("sum", "1", FRAME_UNBOUNDED),
    )
    return with_columns(
        indexed_df,
        n_groves=f"int(least(ceil(_n * {recipe.trees} / {GROVE_DRAWS}), {recipe.trees}))",
    )


def _build_root_nodes(indexed_df: DataFrame, recipe: Recipe) -> DataFrame:
    """Build each tree's root node, with its ``n`` bootstrapped ``members`` and the total bootstrap count per class."""
    sites_df = aggregate_by(
        indexed_df,
        [*SITE_KEY, "positive_share", "n_groves"],
        n_features="max(size(features))",
        days="sort_array(collect_list(struct(at, date, label)))",
    )
    subforests_df = with_columns(
        sites_df,
        dates="days.date",
        labels="days.label",
        grove="explode(sequence(1, n_groves))",
    ).drop("days")
    trees_df = with_columns(
        subforests_df.repartition(
            _shuffle_partition_count(indexed_df), *_SUBFOREST_KEYS
        ),
        tree=f"explode(sequence(grove, {recipe.trees}, n_groves))",
    )
    uniform_expr = f"transform(dates, day -> pmod(xxhash64({recipe.seed}, tree, day), {2**53}) / {double(2**53)})"
    cases = " ".join(
        f"WHEN chance < {double(cumulative_prob)} THEN {k}"
        for k, cumulative_prob in enumerate(_POISSON_CDF)
    )
    member_expr = f"(chance, at) -> shiftleft(at, {BOOTSTRAP_COUNT_BITS}) + CASE {cases} ELSE {len(_POISSON_CDF)} END"
    count_expr = f"(member & {2**BOOTSTRAP_COUNT_BITS - 1})"
    label_expr = f"labels[shiftright(member, {BOOTSTRAP_COUNT_BITS})]"
    bootstrapped_df = with_columns_once(
        trees_df,
        members=f"filter(transform({uniform_expr}, {member_expr}), member -> {count_expr} > 0)",
    )
    return bootstrapped_df.where("size(members) > 0").selectExpr(
        *(*_INHERITED_COLUMNS, "1L AS node", "members", "size(members) AS n"),
        f"aggregate(members, 0L, (total, member) -> total + {count_expr} * {label_expr}) AS positive",
        f"aggregate(members, 0L, (total, member) -> total + {count_expr} * (1 - {label_expr})) AS negative",
    )


def _build_child_nodes(splits_df: DataFrame) -> DataFrame:
    """Build the left and right child of each split node, dividing its members between them."""
    return with_columns(splits_df, side="explode(array(0, 1))").selectExpr(
        *(*_INHERITED_COLUMNS, "2 * node + side AS node"),
        "IF(side = 0, slice(members, 1, left_n), slice(members, left_n + 1, n - left_n)) AS members",
        *[
            f"IF(side = 0, left_{name}, {name} - left_{name}) AS {name}"
            for name in ("n", "positive", "negative")
        ],
    )


def _as_leaves(nodes_df: DataFrame) -> DataFrame:
    return with_columns(nodes_df, feature="int(NULL)", threshold="double(NULL)")


def _shuffle_partition_count(df: DataFrame) -> int:
    """Return an explicit partition count, so AQE does not coalesce small partitions that fan out after the shuffle."""
    spark = df.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def score_by_site(
    samples: DataFrame, scalings: DataFrame, forests: DataFrame
) -> DataFrame:
    """Score each daily sample with its site's forest, adding ``probability`` (null if the site has no forest)."""
    trees_df = aggregate_by(
        forests,
        _TREE_KEYS,
        nodes="map_from_entries(collect_list(struct(node, struct(feature, threshold, vote))))",
        depth="length(bin(max(node))) - 1",
    )
    next_node_expr = "coalesce(2 * node + int(get(features, nodes[node].feature) > nodes[node].threshold), node)"
    leaf_expr = (
        f"aggregate(array_repeat(0, depth), 1L, (node, level) -> {next_node_expr})"
    )
    scaled_df = samples.join(scalings, list(SITE_KEY)).selectExpr(
        *DAY_KEY, f"{_SCALED_FEATURES_EXPR} AS features"
    )
    joined_df = (
        materialize(trees_df)
        .repartition(_shuffle_partition_count(samples), *_TREE_KEYS)
        .join(materialize(scaled_df), list(SITE_KEY))
    )
    return samples.join(
        aggregate_by(joined_df, DAY_KEY, probability=f"avg(nodes[{leaf_expr}].vote)"),
        list(DAY_KEY),
        "left",
    )

"""Gini split search for tree nodes, using cumulative class counts over sorted feature values."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Each entry of ``members`` packs a sample index into the high bits and its bootstrap count into this many low bits.
BOOTSTRAP_COUNT_BITS = 4

SPLIT_NODE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            (
                "site_id",
                "node",
                "positive",
                "negative",
                "left_positive",
                "left_negative",
            ),
            pa.int64(),
        ),
        **dict.fromkeys(
            ("grove", "tree", "n_features", "feature", "n", "left_n"), pa.int32()
        ),
        **dict.fromkeys(("positive_share", "threshold"), pa.float64()),
        "members": pa.list_(pa.int32()),
    }
)


def _to_matrix(list_column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_column).to_numpy().reshape(len(list_column), -1)


def _gini_impurity(
    positive: np.ndarray, negative: np.ndarray, positive_share: float
) -> np.ndarray:
    weighted_positive = positive / positive_share
    with np.errstate(invalid="ignore"):
        return (
            weighted_positive
            / (weighted_positive + negative / (1 - positive_share))
            * negative
        )


def find_best_splits(nodes: pa.Table, samples: pa.Table, min_leaf: int) -> pa.Table:
    """Find the valid split with the lowest Gini impurity, if any, for each node of a single site.

    Candidate features come from ``tried``. Ties are broken by candidate order, then by the lower threshold. The
    returned ``members`` are sorted by the split feature, so the first ``left_n`` belong to the left child.
    """
    if not len(nodes):
        return SPLIT_NODE_SCHEMA.empty_table()
    samples = samples.sort_by("at")
    feature_matrix = _to_matrix(samples["features"])
    positive_share = samples["positive_share"][0].as_py()
    sizes, positive, negative = (
        nodes[name].to_numpy() for name in ("n", "positive", "negative")
    )
    node_idx = np.arange(len(nodes)).repeat(sizes)
    offsets = sizes.cumsum() - sizes
    positions = np.arange(sizes.sum())

    # One matrix row per candidate, with each node's members contiguous and sorted by that node's candidate feature.
    members = pc.list_flatten(nodes["members"]).to_numpy()
    feature_idx = _to_matrix(nodes["tried"]).T.repeat(sizes, axis=1)
    ranks = feature_matrix.argsort(axis=0).argsort(axis=0)
    members = members[
        (
            node_idx * len(feature_matrix)
            + ranks[members >> BOOTSTRAP_COUNT_BITS, feature_idx]
        ).argsort(axis=1)
    ]
    sample_idx = members >> BOOTSTRAP_COUNT_BITS
    bootstrap_counts = members & (2**BOOTSTRAP_COUNT_BITS - 1)
    values = feature_matrix[sample_idx, feature_idx]
    positive_counts = bootstrap_counts * samples["label"].to_numpy()[sample_idx]
    next_values = np.roll(values, -1, axis=1)
    left_n = positions - offsets[node_idx] + 1
    left_positive = (
        positive_counts.cumsum(axis=1) - (positive.cumsum() - positive)[node_idx]
    )
    left_negative = (bootstrap_counts - positive_counts).cumsum(axis=1) - (
        negative.cumsum() - negative
    )[node_idx]
    impurity = _gini_impurity(left_positive, left_negative, positive_share)
    impurity += _gini_impurity(
        positive[node_idx] - left_positive,
        negative[node_idx] - left_negative,
        positive_share,
    )
    is_valid = (next_values > values) & (
        np.minimum(left_n, sizes[node_idx] - left_n) >= max(min_leaf, 1)
    )
    impurity[~is_valid] = np.inf

    candidate_impurity = np.minimum.reduceat(impurity, offsets, axis=1)
    best_candidate = candidate_impurity.argmin(axis=0)
    best_impurity = candidate_impurity.min(axis=0)
    split_idx = np.minimum.reduceat(
        np.where(
            impurity[best_candidate[node_idx], positions] == best_impurity[node_idx],
            positions,
            len(positions),
        ),
        offsets,
    )
    split_columns = {
        "feature": pa.array(
            feature_idx[best_candidate, split_idx], mask=np.isinf(best_impurity)
        ),
        "threshold": pa.array(
            (
                np.float64(values[best_candidate, split_idx])
                + next_values[best_candidate, split_idx]
            )
            / 2,
            mask=np.isinf(best_impurity),
        ),
        "members": pa.ListArray.from_arrays(
            np.append(offsets, len(positions)),
            members[best_candidate[node_idx], positions],
        ),
        "left_n": left_n[split_idx],
        "left_positive": left_positive[best_candidate, split_idx],
        "left_negative": left_negative[best_candidate, split_idx],
    }
    return pa.table(
        [
            split_columns[name] if name in split_columns else nodes[name]
            for name in SPLIT_NODE_SCHEMA.names
        ],
        schema=SPLIT_NODE_SCHEMA,
    )

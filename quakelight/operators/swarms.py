"""Single-linkage clustering of events into swarms by time and distance.

Events are binned into grid cells small enough that all events in a cell are linked, which reduces even the densest
swarm to a graph of cells with a bounded number of neighbours each. Checking one pair of events per pair of neighbouring
cells resolves most links. Cells that may be linked and are not already connected are subdivided repeatedly, pruning
pairs of parts whose bounding boxes are beyond the link distance.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame

from quakelight.domain import COORDINATES, HORIZON, SITE_KEY
from quakelight.functions.columns import with_columns, record, aggregate_by
from quakelight.functions.numbers import double, present
from quakelight.functions.times import floor_div, epoch_micros, time_bucket, to_micros
from quakelight.operators.components import connected_components, replace_with_root
from quakelight.operators.labels import is_significant_expr
from quakelight.operators.lookups import look_up
from quakelight.operators.readings import add_reading_position
from quakelight.operators.series import SeriesSpec
from quakelight.sources.scratch import materialize

LINK_DISTANCE_METRES = 150.0

# Cell edge length as a fraction of the link distance: the diagonal stays within that distance, and a link spans at most
# NEIGHBOUR_RADIUS_CELLS cells along an axis. The neighbour join uses cubic blocks of CELLS_PER_BLOCK cells per edge.
CELL_SIZE_RATIO = 0.57
NEIGHBOUR_RADIUS_CELLS = 2
CELLS_PER_BLOCK = 6

# Cells are recursively split into this many parts along a Z-order curve, which keeps nearby events together.
SPLIT_FANOUT = 8
Z_ORDER_BITS = 12

_GRID_COLUMNS = tuple(f"_cell_{axis}" for axis in COORDINATES)
_AXES = ("t", *COORDINATES)


def _within_link_distance_expr(
    box_a: tuple[str, str],
    box_b: tuple[str, str],
    max_metres: float,
    max_time_gap: timedelta,
) -> str:
    """Return a SQL predicate for whether two (low, high) bounding boxes are within link distance in time and space."""
    (low_a, high_a), (low_b, high_b) = box_a, box_b
    time_gap, *spatial_gaps = (
        f"greatest({low_a}.{axis} - {high_b}.{axis}, {low_b}.{axis} - {high_a}.{axis}, 0)"
        for axis in _AXES
    )
    squared_distance = " + ".join(f"{gap} * {gap}" for gap in spatial_gaps)
    return f"({time_gap} <= {to_micros(max_time_gap)}L AND {squared_distance} <= {double(max_metres * max_metres)})"


def _compute_bounding_boxes(points: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute the bounding box and the earliest and latest event of each group."""
    return aggregate_by(
        points,
        group_keys,
        low=record({axis: f"min(_point.{axis})" for axis in _AXES}),
        high=record({axis: f"max(_point.{axis})" for axis in _AXES}),
        earliest="min(_point)",
        latest="max(_point)",
    )


def _build_grid_cells(points: DataFrame, cell_keys: Sequence[str]) -> DataFrame:
    """Return the bounding boxes of the non-empty cells, with ``cell`` ids assigned in time order."""
    return materialize(
        with_columns(
            _compute_bounding_boxes(points, cell_keys).orderBy(*cell_keys),
            cell="monotonically_increasing_id()",
        )
    )


def _find_candidate_cell_pairs(
    cells: DataFrame, keys: Sequence[str], max_metres: float, max_time_gap: timedelta
) -> DataFrame:
    """Find cell pairs ``a`` and ``b`` that may be linked. ``certain`` is true if their representative events are."""
    block_exprs = {}
    probe_df = with_columns(cells, _slot="explode(array(_slot, _slot + 1))")
    for axis in _GRID_COLUMNS:
        block_exprs[axis] = floor_div(axis, CELLS_PER_BLOCK)
        first_block, last_block = (
            floor_div(f"({axis} + {offset})", CELLS_PER_BLOCK)
            for offset in (-NEIGHBOUR_RADIUS_CELLS, NEIGHBOUR_RADIUS_CELLS)
        )
        probe_df = with_columns(
            probe_df, **{axis: f"explode(sequence({first_block}, {last_block}))"}
        )
    join_keys = [*keys, "_slot", *_GRID_COLUMNS]
    left_df = probe_df.selectExpr(
        *join_keys, "cell AS a", "low AS low_a", "high AS high_a", "latest"
    )
    right_df = with_columns(cells, **block_exprs).selectExpr(
        *join_keys, "cell AS b", "low", "high", "earliest"
    )
    is_candidate = _within_link_distance_expr(
        ("low_a", "high_a"), ("low", "high"), max_metres, max_time_gap
    )
    is_certain = _within_link_distance_expr(
        ("latest", "latest"), ("earliest", "earliest"), max_metres, max_time_gap
    )
    pairs = left_df.join(right_df, join_keys).where(f"a < b AND {is_candidate}")
    return materialize(pairs.selectExpr("a", "b", f"{is_certain} AS certain"))


def _add_z_order_position(cell_points: DataFrame) -> DataFrame:
    """Add each event's ``position`` within its cell, along a Z-order curve through the cell's bounding box."""
    quantized_coords = {
        f"_step_{axis}": f"bigint(nvl(try_divide(_point.{axis} - low.{axis}, high.{axis} - low.{axis}), 0) "
        f"* {2**Z_ORDER_BITS - 1})"
        for axis in COORDINATES
    }
    interleaved_bits = (
        f"shiftleft({coord} & {2**bit}, {2 * bit + index})"
        for bit in range(Z_ORDER_BITS)
        for index, coord in enumerate(quantized_coords)
    )
    encoded_df = with_columns(cell_points, **quantized_coords).selectExpr(
        "cell", "_point", "_point.*", f"{' | '.join(interleaved_bits)} AS _curve"
    )
    indexed_df = add_reading_position(
        materialize(encoded_df), SeriesSpec(("cell",), ("_curve", *COORDINATES, "t"))
    )
    return materialize(indexed_df.select("cell", "position", "_point"))


def _resolve_uncertain_links(
    uncertain_pairs: DataFrame,
    cell_points: DataFrame,
    max_metres: float,
    max_time_gap: timedelta,
) -> DataFrame:
    """Return the components ``a`` and ``b`` that are linked by a pair of events in the cells of ``uncertain_pairs``.

    Each iteration subdivides the parts still within link distance, down to single events. The search between two
    components stops at the first link. Joins are keyed by part, so that two dense cells are spread over many tasks.
    """
    cell_points = _add_z_order_position(cell_points)
    part_size = 1
    max_position = cell_points.selectExpr("max(position)").first()[0]
    while part_size * SPLIT_FANOUT <= max_position:
        part_size *= SPLIT_FANOUT
    component_keys = ["group_a", "group_b"]
    confirmed_links = []
    pairs = with_columns(uncertain_pairs, whole_a="0L", whole_b="0L")
    while part_size and not pairs.isEmpty():
        part_boxes = materialize(
            _compute_bounding_boxes(
                with_columns(cell_points, part=f"position DIV {part_size}"),
                ["cell", "part"],
            )
        )
        for side in "ab":
            aliased_columns = (
                f"{name} AS {name}_{side}"
                for name in ("part", "low", "high", "earliest", "latest")
            )
            child_parts = part_boxes.selectExpr(
                f"cell AS {side}",
                f"part DIV {SPLIT_FANOUT} AS whole_{side}",
                *aliased_columns,
            )
            pairs = pairs.join(child_parts, [side, f"whole_{side}"])
        nearby_pairs = pairs.where(
            _within_link_distance_expr(
                ("low_a", "high_a"), ("low_b", "high_b"), max_metres, max_time_gap
            )
        )
        is_certain = _within_link_distance_expr(
            ("latest_a", "latest_a"),
            ("earliest_b", "earliest_b"),
            max_metres,
            max_time_gap,
        )
        candidate_pairs = nearby_pairs.selectExpr(
            *component_keys,
            "a",
            "b",
            "part_a AS whole_a",
            "part_b AS whole_b",
            f"{is_certain} AS certain",
        )
        candidate_pairs = materialize(candidate_pairs.hint("rebalance"))
        confirmed_links.append(
            candidate_pairs.where("certain").select(*component_keys).distinct()
        )
        pairs = look_up(
            candidate_pairs, confirmed_links[-1], component_keys, "left_anti"
        ).drop("certain")
        part_size = part_size // SPLIT_FANOUT
    return materialize(reduce(DataFrame.union, confirmed_links).toDF("a", "b"))


def _assign_cells_to_swarms(
    points: DataFrame, keys: Sequence[str], max_metres: float, max_time_gap: timedelta
) -> DataFrame:
    """Return the key columns of every non-empty cell with its ``_swarm`` id."""
    cell_keys = [*keys, "_slot", *_GRID_COLUMNS]
    cells = _build_grid_cells(points, cell_keys)
    pairs = _find_candidate_cell_pairs(cells, keys, max_metres, max_time_gap)
    components = connected_components(pairs.where("certain"))
    cell_swarms = replace_with_root(
        cells.selectExpr(*cell_keys, "cell AS _swarm"), "_swarm", components
    )

    uncertain_pairs = pairs.where("NOT certain").selectExpr(
        "a", "b", "a AS group_a", "b AS group_b"
    )
    uncertain_pairs = replace_with_root(
        replace_with_root(uncertain_pairs, "group_a", components), "group_b", components
    )
    uncertain_pairs = materialize(uncertain_pairs.where("group_a != group_b"))
    if uncertain_pairs.isEmpty():
        return cell_swarms
    uncertain_cells = cells.join(
        uncertain_pairs.selectExpr("explode(array(a, b)) AS cell"), "cell", "left_semi"
    )
    cell_points = look_up(
        points.select(*cell_keys, "_point"),
        uncertain_cells.drop("earliest", "latest"),
        cell_keys,
        "inner",
    )
    return replace_with_root(
        cell_swarms,
        "_swarm",
        connected_components(
            _resolve_uncertain_links(
                uncertain_pairs, cell_points.distinct(), max_metres, max_time_gap
            )
        ),
    )


def cluster_event_swarms(
    events: DataFrame,
    keys: Sequence[str] = SITE_KEY,
    max_metres: float = LINK_DISTANCE_METRES,
    max_time_gap: timedelta = HORIZON,
) -> DataFrame:
    """Assign each event a ``swarm_id`` (the id of its swarm's earliest event), with swarm size and magnitude stats.

    Two events at the same site are linked when they are at most ``max_time_gap`` and ``max_metres`` apart. An event
    with a missing coordinate forms a single-event swarm.
    """
    binned_events = with_columns(
        events,
        _point=record(
            {"t": epoch_micros("occurred_at"), **{axis: axis for axis in COORDINATES}}
        ),
        _slot=time_bucket("occurred_at", max_time_gap),
        **{
            grid_column: f"floor({present(axis)} / {double(max_metres * CELL_SIZE_RATIO)})"
            for grid_column, axis in zip(_GRID_COLUMNS, COORDINATES)
        },
    )
    cell_swarms = _assign_cells_to_swarms(
        binned_events.dropna(subset=list(_GRID_COLUMNS)), keys, max_metres, max_time_gap
    )
    swarm_events = materialize(
        look_up(
            binned_events, cell_swarms, [*keys, "_slot", *_GRID_COLUMNS]
        ).selectExpr(
            "event_id",
            *keys,
            "occurred_at",
            "magnitude",
            "coalesce(_swarm, -1) AS _swarm",
            "IF(_swarm IS NULL, event_id, '') AS _unlocated",
        )
    )
    swarm_aggregates = {
        "swarm_id": "min(struct(occurred_at, event_id)).event_id",
        "swarm_size": "count(*)",
        "n_significant": f"count_if({is_significant_expr()})",
        "magnitude_max": f"max({present('magnitude')})",
    }
    swarm_keys = ["_swarm", "_unlocated"]
    return look_up(
        swarm_events,
        aggregate_by(swarm_events, swarm_keys, **swarm_aggregates),
        swarm_keys,
    ).select("event_id", *keys, *swarm_aggregates)

"""Edge-case tests for swarm clustering and connected components: long chains, dense clusters and exact thresholds."""

import random
from datetime import timedelta

from pyspark.sql.functions import lit

from quakelight.domain import COORDINATES
from quakelight.operators import swarms
from quakelight.operators.components import connected_components
from quakelight.plans.seismicity import event_swarms
from quakelight.plans.seismicity_sql import EVENT_SWARMS
from quakelight.sources.tables import small_table
from tests.support.compare import assert_same_rows, connect_duckdb
from tests.support.odd_fleet import write_tables
from tests.support.rows import at, collect_columns


def test_connected_components_merge_across_partitions(chunked_spark):
    chain = list(range(200))
    random.Random(0).shuffle(chain)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1100)),
        (5000, 5000),
    ]
    components = collect_columns(
        connected_components(small_table(chunked_spark, edges, "a bigint, b bigint")),
        "node",
    )
    assert components["root"] == [0] * 200 + [1000] * 100 + [5000]


def test_swarms_match_brute_force_reference(spark, tmp_path):
    rng, start = random.Random(5), at("2023-01-01")
    chain = [
        (1, start + timedelta(hours=48 * step), 150.0 * step, 0, 0)
        for step in range(40)
    ]
    just_out_of_range = [(2, start, 150.001 * step, 0, 0) for step in range(5)]
    duplicates = [(3, start, 10, 10, 10)] * 60
    random_points = [
        (
            4,
            start + timedelta(hours=rng.uniform(0, 300)),
            *(rng.uniform(-400, 400) for _ in range(3)),
        )
        for _ in range(400)
    ]
    columns = ("site_id", "occurred_at", "east_m", "north_m", "depth_m")
    events = [
        {
            "event_id": f"e{i}",
            "magnitude": rng.uniform(-1, 1),
            **dict(zip(columns, event)),
        }
        for i, event in enumerate(
            [*chain, *just_out_of_range, *duplicates, *random_points]
        )
    ]
    data_dir = write_tables(tmp_path, seismic_events=events)

    actual = event_swarms(spark, data_dir).toArrow()

    assert_same_rows(
        actual, connect_duckdb(data_dir).sql(EVENT_SWARMS).to_arrow_table()
    )
    assert actual.to_pandas().groupby("site_id").swarm_size.max().tolist()[:3] == [
        40,
        1,
        60,
    ]


def test_dense_clusters_just_out_of_range_are_separated_without_all_pairs_comparison(
    spark,
):
    """Two spheres of radius 10 are offset diagonally, so their bounding boxes are within the link distance.

    Site 2 has one pair of events just close enough to link its spheres.
    """
    sphere_df = spark.range(400_000).selectExpr(
        "id", "1L AS site_id", "array(randn(1), randn(2), randn(3)) AS towards"
    )
    closest_pair_df = spark.range(400_000, 400_002).selectExpr(
        "id", "2L AS site_id", "array_repeat(1D - 2 * (id % 2), 3)"
    )
    directions_df = (
        sphere_df.where("id < 200000")
        .union(sphere_df.where("id >= 398000").withColumn("site_id", lit(2)))
        .union(closest_pair_df)
    )
    norm_expr = "sqrt(aggregate(towards, 0D, (total, part) -> total + part * part))"
    offset_expr = "IF(site_id = 1, 170.001, 169.9999) / sqrt(3)"
    events_df = directions_df.selectExpr(
        "string(id) AS event_id",
        "site_id",
        "0D AS magnitude",
        "TIMESTAMP_NTZ '2023-01-01 00:00:00' + make_dt_interval(0, 0, 0, id % 9973) AS occurred_at",
        *(
            f"40 + id % 2 * {offset_expr} + 10 * towards[{i}] / {norm_expr} AS {axis}"
            for i, axis in enumerate(COORDINATES)
        ),
    )
    sizes_df = (
        swarms.cluster_event_swarms(events_df)
        .select("site_id", "swarm_id", "swarm_size")
        .distinct()
        .drop("swarm_id")
    )
    assert sorted(sizes_df.collect()) == [(1, 100_000), (1, 100_000), (2, 2002)]

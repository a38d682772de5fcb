"""Test DataFrame operators against hand-computed results and brute-force implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    lit,
    sha1,
    sort_array,
    spark_partition_id,
)

from feedloom.operators import joins, paging, projection
from feedloom.operators.dedupe import first_per_key, latest_per_key
from feedloom.operators.graph import connected_components, find_roots
from feedloom.operators.ordered import OrderedGroups, join_as_of, with_neighbours
from feedloom.operators.periods import (
    MAX_SPANS,
    TimeRanges,
    bucket_events,
    merge_sessions,
    build_validity_periods,
)
from feedloom.operators.profile import profile_columns
from tests.comparing import get_physical_plan, collect_sorted


def random_skewed_key(rng):
    """Return a random key that is 'hot' half of the time and occasionally null."""
    return rng.choice(
        ["hot"] * 3 + [None, f"a{rng.randrange(9)}", f"z{rng.randrange(9)}"]
    )


def test_projections(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], ["Mã SP", "a.b", "mã sp", "?"])
    with pytest.raises(projection.MissingColumnsError, match="x, y"):
        projection.select_required(df, ["a.b", "x", "y"])
    assert projection.select_available(df, ["x", "?", "a.b"]).columns == ["?", "a.b"]
    assert projection.select_renamed(df, {"a.b": "c"}).first().asDict() == {"c": 2}
    assert projection.normalize_column_names(df).columns == [
        "ma_sp",
        "ab",
        "ma_sp_3",
        "col_4",
    ]


def test_flatten_keeps_rows_with_empty_or_null_arrays(spark):
    df = spark.createDataFrame(
        [(1, "own", [("a",), None, ("b",)]), (2, "own", []), (3, "own", None)],
        "id int, x string, items array<struct<x string>>",
    )
    assert collect_sorted(projection.flatten(df, "items"), "id", "position", "x") == [
        (1, 0, "a"),
        (1, 1, None),
        (1, 2, "b"),
        (2, None, None),
        (3, None, None),
    ]


def test_tagged_union_and_conditional_update(spark):
    dfs_by_tag = {
        "a": spark.sql("SELECT 1 AS x, 2 AS y"),
        "b": spark.sql("SELECT 3 AS y"),
    }
    union_df = projection.union_with_tag("tag", dfs_by_tag)
    updated_df = projection.update_where(union_df, col("x") > 0, y=lit(None))
    assert collect_sorted(updated_df) == [("a", 1, None), ("b", None, 3)]


def test_column_evaluated_once_is_not_inlined_into_filters(spark):
    df = projection.with_columns_evaluated_once(
        spark.range(5), digest=sha1(col("id").cast("string"))
    )
    assert (
        get_physical_plan(df.where("digest > 'a' AND digest < 'f'")).count("sha1(") == 1
    )


def test_latest_per_key_sorts_nulls_last_and_limits_before_shuffle(spark):
    df = spark.createDataFrame(
        [("a", None, 9), ("a", 1, 1), ("a", 1, 2), (None, None, 3), (None, None, 4)],
        "key string, at int, seq int",
    )
    latest_df = latest_per_key(df, ["key"], ["at", "seq"])
    assert collect_sorted(latest_df) == [(None, None, 4), ("a", 1, 2)]
    assert collect_sorted(first_per_key(df, ["key"], ["seq"]), "seq") == [(1,), (3,)]
    assert "row_number(), 1, Partial" in get_physical_plan(latest_df)


def test_time_ranges_cover_batch_but_exclude_gap_after_outlier(spark):
    days_df = spark.range(400).selectExpr(
        "timestamp_ntz'2025-01-01' + make_dt_interval(int(id)) at"
    )
    batch_df = days_df.where("dayofyear(at) = 50 OR year(at) = 2026")
    ranges = TimeRanges.of(batch_df, "at")
    assert len(ranges.bounds) == MAX_SPANS
    assert collect_sorted(days_df.where(ranges.contain("at"))) == collect_sorted(
        batch_df
    )
    assert (
        days_df.where(ranges.contain("at", timedelta(days=1))).count()
        == batch_df.count() + 3
    )
    assert days_df.where(TimeRanges.of(batch_df.limit(0), "at").contain("at")).isEmpty()


@pytest.mark.parametrize(
    ("listed", "kept"),
    [([], [("a",), ("b",)]), (["a", "a"], [("b",)]), (["a", None], [])],
)
def test_filter_not_in(spark, like_a_cluster, listed, kept):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "id string")
    exclusions_df = spark.createDataFrame(
        [(entry,) for entry in listed], "entry string"
    )
    assert collect_sorted(joins.filter_not_in(df, "id", exclusions_df)) == kept


def test_semi_join_splits_skewed_key_when_joining_an_aggregate(
    spark, like_a_cluster, spark_settings
):
    spark_settings(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    df = spark.range(90_000, numPartitions=9).selectExpr(
        "id", "if(id % 3 > 0, 0, id) AS key"
    )
    matched_df = joins.semi_join(
        df, spark.range(9000).selectExpr("nullif(id, 1) AS key")
    )
    assert len(matched_df.collect()) == 63_000
    assert "SortMergeJoin(skew=true)" in get_physical_plan(matched_df)


def test_group_aggregates_are_added_to_every_row_without_partition_skew(
    spark, like_a_cluster
):
    rng = random.Random(1)
    data = [(i, random_skewed_key(rng)) for i in range(2000)]
    df = spark.createDataFrame(data, "id int, key string")
    result_df = joins.with_group_aggregates(df, ["key"], ["id"], size=(F.sum, lit(1)))
    actual = collect_sorted(result_df.withColumn("task", spark_partition_id()))
    group_sizes = Counter(key for _, key in data)
    assert [row[:3] for row in actual] == [
        (i, key, group_sizes[key]) for i, key in data
    ]
    assert (
        max(Counter(partition for *_, partition in actual).values())
        < group_sizes["hot"] / 2
    )


def test_scan_across_slices_matches_window_semantics(spark, like_a_cluster):
    rng = random.Random(2)
    data = [
        (ts, random_skewed_key(rng), ts if rng.random() < 0.01 else None)
        for ts in range(900)
    ]
    df = spark.createDataFrame(
        rng.sample(data, len(data)), "at int, key string, mark int"
    )
    groups = OrderedGroups.of(df, ["key"], ["at"])
    scanned = groups.scan(
        number="n",
        running={"sum": "mark"},
        previous={"back": "mark"},
        following={"next": "mark"},
    )

    def compute_expected(ts, key, current_value):
        earlier = [value for t, k, value in data if k == key and t < ts]
        later = [
            value for t, k, value in data if k == key and t > ts and value is not None
        ]
        previous = max((value for value in earlier if value is not None), default=None)
        running_sum = sum(filter(None, [*earlier, current_value]))
        return ts, len(earlier) + 1, running_sum, previous, min(later, default=None)

    expected = [compute_expected(*row) for row in data]
    assert collect_sorted(scanned.rows, "at", "n", "sum", "back", "next") == expected
    partitions_df = scanned.rows.select("n", spark_partition_id().alias("task"))
    assert (
        max(
            Counter(
                partition for _, partition in collect_sorted(partitions_df)
            ).values()
        )
        < len(data) / 8
    )


@pytest.mark.parametrize(
    "task_rows", [1, 1000], ids=["hot groups sliced", "all groups fit"]
)
def test_neighbours_do_not_depend_on_which_groups_are_sliced(
    spark, like_a_cluster, task_rows
):
    rng = random.Random(4)
    data = [
        (ts, random_skewed_key(rng), ts if rng.random() < 0.05 else None)
        for ts in range(900)
    ]
    df = spark.createDataFrame(
        rng.sample(data, len(data)), "at int, key string, mark int"
    )
    result_df = with_neighbours(
        df,
        ["key"],
        ["at"],
        previous={"back": "mark"},
        following={"next": "mark"},
        task_rows=task_rows,
    )

    def compute_expected(ts, key):
        values = [value for _, k, value in data if k == key and value is not None]
        before = [v for v in values if v < ts]
        after = [v for v in values if v > ts]
        return ts, key, max(before, default=None), min(after, default=None)

    actual = sorted(
        result_df.select("at", "key", "back", "next", spark_partition_id()).collect()
    )
    assert [row[:4] for row in actual] == [
        compute_expected(ts, key) for ts, key, _ in data
    ]
    hot_rows_per_partition = Counter(row[4] for row in actual if row.key == "hot")
    assert max(hot_rows_per_partition.values()) <= max(task_rows, len(data) / 8)


def test_as_of_join_matches_brute_force(spark, like_a_cluster):
    rng = random.Random(3)

    def generate_rows(count):
        return [
            (i, random_skewed_key(rng), rng.choice([None, *range(25)]))
            for i in range(count)
        ]

    sales = generate_rows(500)
    prices = generate_rows(60)
    joined_df = join_as_of(
        spark.createDataFrame(sales, "sale int, key string, at int"),
        spark.createDataFrame(prices, "price int, key string, since int"),
        ["key"],
        at="at",
        valid_from="since",
        tie_breakers=["price"],
    )

    def compute_expected(key, ts):
        candidates = [
            (since, p)
            for p, k, since in prices
            if k == key and None not in (key, since, ts)
        ]
        return max(
            (candidate for candidate in candidates if candidate[0] <= ts),
            default=(None, None),
        )[1]

    assert collect_sorted(joined_df, "sale", "price") == [
        (i, compute_expected(key, ts)) for i, key, ts in sales
    ]


def test_validity_periods_match_brute_force(spark, like_a_cluster):
    rng = random.Random(4)
    data = [
        (random_skewed_key(rng), ts, rng.choice([None] * 40 + [1, 2]))
        for ts in range(700)
    ]
    expected, open_periods = [], {}
    for key, ts, value in data:
        period = open_periods.get(key)
        if period is None or period[2] != value:
            if period:
                period[4] = ts
            open_periods[key] = [key, period[1] + 1 if period else 1, value, ts, None]
            expected.append(open_periods[key])
    df = spark.createDataFrame(data, "key string, at int, value int")
    periods_df = build_validity_periods(df, ["key"], "at", ["value"]).drop(
        "next_values"
    )
    assert Counter(collect_sorted(periods_df)) == Counter(map(tuple, expected))


def test_gap_equal_to_timeout_continues_session(spark):
    start = datetime(2025, 4, 1)
    gap = timedelta(minutes=30)
    times = [start + timedelta(seconds=s) for s in (0, 0, 1799, 3599, 5400, 7200)]
    events_df = spark.createDataFrame(
        [("k", ts) for ts in times], "key string, at timestamp_ntz"
    )
    sessions_df = merge_sessions(
        bucket_events(events_df, ["key"], "at", gap), ["key"], gap
    )
    assert collect_sorted(sessions_df) == [
        ("k", times[0], times[3], 4),
        ("k", times[4], times[5], 2),
    ]


@pytest.mark.parametrize("count", [200, 203])
def test_pages_have_no_gaps(spark, like_a_cluster, count):
    pages_df = paging.paginate(spark.range(count, numPartitions=5), ["id"], size=10)
    last_page_idx = (count - 1) // 10
    assert collect_sorted(pages_df) == [
        (i, i // 10 + 1, i % 10 + 1, i // 10 == last_page_idx) for i in range(count)
    ]


def test_keyset_batches_continue_after_previous_id(spark, like_a_cluster):
    df = spark.range(50).withColumn("page", lit("g"))
    batches_df = paging.build_keyset_batches(df, ["page"], ["id"], "id", size=20)
    assert collect_sorted(batches_df, "batch_no", "after_id", "ids") == [
        (1, None, list(range(20))),
        (2, 19, list(range(20, 40))),
        (3, 39, list(range(40, 50))),
    ]
    assert collect_sorted(paging.get_next_page(df, "id", None, 1), "id") == [(0,)]
    assert collect_sorted(paging.get_next_page(df, "id", 47, 20), "id", "position") == [
        (48, 1),
        (49, 2),
    ]


def test_page_plans_cover_any_total(spark):
    totals = [(None,), (-5,), (20,), (21,), (5_000_001,)]
    plan_df = paging.plan_pages(
        spark.createDataFrame(totals, "total bigint"), "total", 20
    )
    page_counts_df = plan_df.groupBy("total").agg(
        F.count("*"), count_distinct("page_no"), F.max("page_no")
    )
    assert [row[1:] for row in collect_sorted(page_counts_df)] == [
        (n,) * 3 for n in (1, 1, 1, 2, 250_001)
    ]


@pytest.mark.parametrize("last_edges", [0, 100, 10_000])
def test_connected_components_match_brute_force(spark, last_edges):
    rng = random.Random(5)
    chain = rng.sample(range(1000, 1500), 500)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, 2001 + i) for i in range(300)),
        (9999, 9999),
    ]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(160)]
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    result_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), last_edges
    )
    components_df = result_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    expected = {
        tuple(sorted(nodes)) for nodes in component_by_node.values() if len(nodes) > 1
    }
    assert collect_sorted(components_df) == [
        (nodes[0], list(nodes)) for nodes in sorted(expected)
    ]


def test_find_roots_matches_brute_force(spark):
    rng = random.Random(6)
    parents = {1000 + i: 999 + i for i in range(1, 130)} | {2000: 2000, 2001: 2000}
    parents |= {i: rng.randrange(210) for i in range(200)} | {
        3000: 3001,
        3001: 3002,
        3002: 3000,
    }

    def find_root_and_depth(node):
        for depth in range(len(parents) + 1):
            if node not in parents:
                return node, depth
            node = parents[node]
        return None, None

    roots_df = find_roots(
        spark.createDataFrame(parents.items(), "child int, parent int")
    )
    assert collect_sorted(roots_df) == [
        (node, *find_root_and_depth(node)) for node in sorted(parents)
    ]


def test_profile_counts_values_exactly(spark):
    df = spark.createDataFrame(
        [
            ("a", 0.0, ["a, b"]),
            ("A", -0.0, ["a", "b"]),
            ("\xa0", None, None),
            (None, None, []),
        ],
        "`a.b` string, amount double, items array<string>",
    )
    assert collect_sorted(profile_columns(df)) == [
        ("a.b", 1, "string", 4, 1, 1, 3),
        ("amount", 2, "double", 4, 2, 0, 1),
        ("items", 3, "array<string>", 4, 1, 0, 3),
    ]

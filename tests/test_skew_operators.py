"""Test skew-aware operators for partition balance and against brute-force implementations."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id

from tablesync.operators.as_of import AsOfJoin
from tablesync.operators.graphs import find_roots, find_shortest_paths
from tablesync.operators.intervals import compute_coverage
from tablesync.operators.ordered import (
    adjacent_value,
    in_order,
    largest,
    nearest_non_null,
    running_min,
    total,
)
from tablesync.operators.skew import MIN_SPLIT_ROWS_SETTING, join_many_to_many, lookup
from tests.support import collect_row_counts


@pytest.fixture(params=["spark", "strained_spark"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("group", [["group"], []])
def test_ordered_scans_match_brute_force(session, group):
    rng = random.Random(1)
    group_keys = ["hot", "hot", None, None, "a"]
    rows = [
        (rng.choice([*group_keys, str(n)]), n, rng.choice([None] * 9 + [n % 7]))
        for n in rng.sample(range(-500, 500), 600)
    ]
    value = col("value")
    scan = (
        in_order(
            session.createDataFrame(rows, "group string, n int, value int"),
            group,
            ["n"],
        )
        .looking_back(
            most=largest(value), sum=total(value), previous=nearest_non_null(value)
        )
        .looking_ahead(
            least=running_min(value),
            next=nearest_non_null(value),
            neighbour=adjacent_value(col("n")),
        )
    )

    def compute_expected(row):
        group_rows = sorted(
            other[1:] for other in rows if not group or other[0] == row[0]
        )
        before = [v for n, v in group_rows if n < row[1] and v is not None]
        after = [v for n, v in group_rows if n > row[1] and v is not None]
        neighbour = min((n for n, _ in group_rows if n > row[1]), default=None)
        lookback_values = (
            max(before, default=None),
            sum(before),
            before[-1] if before else None,
        )
        return (
            *row,
            *lookback_values,
            min(after, default=None),
            after[0] if after else None,
            neighbour,
        )

    assert collect_row_counts(scan.rows) == Counter(map(compute_expected, rows))


def test_as_of_joins_handle_ties_and_nulls(session):
    times = [None, 0, 5, *[10] * 80, 11, 20, 21]
    left_df = session.createDataFrame(list(enumerate(times)), "id int, time int")
    events_df = session.createDataFrame(
        [(5, 9), (10, 1), (20, 2)], "time int, value int"
    )
    join = AsOfJoin(left_df, events_df, "time", ["id"])
    following = {None: 9, 0: 9, 5: 9, 10: 1, 11: 2, 20: 2, 21: None}
    preceding = {None: None, 0: None, 5: None, 10: 9, 11: 1, 20: 1, 21: 2}
    for result_df, expected in (
        (join.first_at_or_after(), following),
        (join.last_strictly_before(), preceding),
    ):
        assert collect_row_counts(result_df, "time", "value") == Counter(
            (time, expected[time]) for time in times
        )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_matches_unsalted_join(strained_spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    skewed_df = strained_spark.range(3000).selectExpr(key_expr, "id")
    lookup_df = strained_spark.range(1500).selectExpr("id AS key", "-id AS value")
    assert collect_row_counts(
        lookup(skewed_df, lookup_df, ["key"], how)
    ) == collect_row_counts(skewed_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("operator", ["scan", "lookup"])
def test_hot_key_is_distributed_across_partitions(spark, operator):
    session = spark.newSession()
    session.conf.set(MIN_SPLIT_ROWS_SETTING, "1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(90_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    if operator == "scan":
        result_df = (
            in_order(skewed_df, ["key"], ["id"]).looking_back(value=total(lit(1))).rows
        )
    else:
        result_df = lookup(
            skewed_df,
            session.range(90_000).selectExpr("id AS key", "id AS value"),
            ["key"],
        )
    partition_sizes = (
        result_df.groupBy(spark_partition_id()).agg(count("value")).collect()
    )
    assert max(row_count for _, row_count in partition_sizes) < 0.1 * 90_000


@pytest.mark.parametrize(("parents", "children"), [(1000, 1000), (4, 250_000)])
def test_many_to_many_join_distributes_hot_key_across_partitions(
    spark, parents, children
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    left_df = session.range(parents + 5).selectExpr(
        "if(id < 5, id, -1) AS via", "id AS origin"
    )
    right_df = session.range(children + 3).selectExpr(
        "if(id < 3, id, -1) AS via", "id AS target"
    )
    joined_df = join_many_to_many(left_df, right_df, "via")
    partition_sizes = [
        n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == joined_df.distinct().count() == parents * children + 3
    )
    assert max(partition_sizes) < 0.35 * sum(partition_sizes)


def test_interval_coverage_matches_brute_force(session):
    rng = random.Random(2)
    bounds = [None, *range(150), *[0] * 70]
    intervals = [(n, rng.choice(bounds), rng.choice(bounds)) for n in range(200)]
    valid_intervals = [row for row in intervals if None not in row and row[1] < row[2]]

    def compute_expected(bound):
        covering_ids = [n for n, low, high in valid_intervals if low <= bound < high]
        return bound, len(covering_ids), min(covering_ids, default=None)

    result_df = compute_coverage(
        session.createDataFrame(intervals, "id int, low int, high int")
    )
    assert collect_row_counts(result_df) == Counter(
        map(
            compute_expected,
            {endpoint for row in valid_intervals for endpoint in row[1:]},
        )
    )


def test_find_roots_matches_sequential_traversal(session):
    rng = random.Random(3)
    parents = {n: rng.choice([None, *range(60)]) for n in range(60)}
    chain = rng.sample(range(100, 300), 130)
    cyclic_chain = rng.sample(range(300, 400), 70)
    parents |= dict(zip(chain, [*chain[1:], None]))
    parents |= dict(zip(cyclic_chain, [*cyclic_chain[1:], cyclic_chain[33]]))
    parents |= {500: 500, **dict.fromkeys(range(600, 720), chain[0])}

    def compute_expected(node):
        path = [node]
        while (parent := parents[path[-1]]) is not None:
            if parent in path:
                return node, None, None, None, min(path[path.index(parent) :])
            path.append(parent)
        return node, path[-1], len(path) - 1, str(path[-1]), None

    edges = [(node, parent, str(node)) for node, parent in parents.items()]
    result_df = find_roots(
        session.createDataFrame(edges, "node int, parent int, label string")
    )
    assert collect_row_counts(result_df) == Counter(map(compute_expected, parents))


def test_shortest_paths_match_breadth_first_search(session):
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(40)] + [(5, 5), (30, 10), (3, 7)]
    edges += [(rng.randrange(40, 70), rng.randrange(40, 70)) for _ in range(45)]
    edges += [(n, 100) for n in range(70, 100)] + [(100, n) for n in range(101, 130)]

    def compute_expected(origin):
        visited, frontier, hops = {origin}, {origin}, 0
        while (
            frontier := {target for source, target in edges if source in frontier}
            - visited
        ):
            visited, hops = visited | frontier, hops + 1
            yield from ((origin, target, hops) for target in frontier)

    result_df = find_shortest_paths(
        session.createDataFrame(edges, "origin int, target int")
    )
    assert collect_row_counts(result_df) == Counter(
        path for origin in range(130) for path in compute_expected(origin)
    )

"""Test the generic operators against brute-force references, with hot keys, ties and nulls."""

import random
import statistics
from collections import Counter, defaultdict
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from halfstar.operators.bootstrap import bootstrap_means
from halfstar.operators.graph import bipartite_core, find_component_roots
from halfstar.operators.lookup import BROADCAST_SETTING, KeyedTable, lookup
from halfstar.operators.ranking import global_rank, top_k_per_group
from halfstar.operators.running import group_medians, with_prefix_sums
from halfstar.operators.selection import (
    IntervalEstimate,
    exact_quantiles,
    order_statistics,
)
from halfstar.operators.skew import add_salt
from halfstar.operators.staging import (
    CHECKPOINT_SETTING,
    IterationStager,
    shared_folder,
    stage,
    staging_scope,
)
from halfstar.operators.tabulate import create_literal_table
from halfstar.operators.temporal import (
    session_slot,
    with_next_event,
    with_session_start,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    override_setting,
    work_done,
)


def largest_task_share(spark, df):
    with override_setting(spark, "spark.sql.adaptive.enabled", "false"):
        rows = df.select(F.spark_partition_id(), F.hash("*")).collect()
    partition_sizes = Counter(partition_id for partition_id, _ in rows)
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_null_and_hot_keys(spark, either_join, how):
    df = spark.range(0, 3_000, numPartitions=5).selectExpr(
        "id",
        "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE id % 50 END AS key",
    )
    values = {1: "hot", None: "null", 3: "rare", 999: "unused"}
    lookup_df = create_literal_table(spark, values.items(), "key long, value string")
    table = KeyedTable.compute(lookup_df, ["key"])
    joined_rows = [(row_id, key, values.get(key)) for row_id, key in df.collect()]
    expected = {
        "left": joined_rows,
        "inner": [row for row in joined_rows if row[2]],
        "left_semi": [row[:2] for row in joined_rows if row[2]],
        "left_anti": [row[:2] for row in joined_rows if not row[2]],
    }
    assert_same_rows(lookup(df, table, how=how), expected[how])


@pytest.mark.parametrize("text", ["repeat('x', {})", "array(NULL, repeat('x', {}))"])
def test_lookup_broadcasts_by_measured_size_not_row_count(spark, text):
    small_table, large_table = (
        KeyedTable.compute(
            spark.range(10).withColumn("text", F.expr(text.format(length))), ["id"]
        )
        for length in (1, 1_000)
    )
    with override_setting(spark, BROADCAST_SETTING, "5000"):
        assert "BroadcastHashJoin" in get_executed_plan(
            lookup(spark.range(100), small_table)
        )
        assert "Broadcast" not in get_executed_plan(
            lookup(spark.range(100), large_table)
        )


def test_iterative_staging_keeps_size_estimates_bounded(spark):
    table = KeyedTable.stage(spark.range(100), ["id"])
    for _ in range(3):
        table = KeyedTable.stage(lookup(table.frame, table, how="inner"), ["id"])
    estimated_bytes = (
        table.frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    assert table.n_rows == 100 and int(str(estimated_bytes)) < 100_000


def test_salt_is_independent_of_shuffle_row_order(spark):
    df = spark.range(3_000).selectExpr(
        "id % 700 a", "id % 3 / 2 b", "map(1, id % 11) c", "id"
    )
    sorted_dfs = [
        df.repartition(2, "a").sortWithinPartitions(order("id"))
        for order in (F.asc, F.desc)
    ]
    asc_df, desc_df = (
        add_salt(sorted_df.drop("id"), "16", "lane") for sorted_df in sorted_dfs
    )
    assert_same_rows(asc_df, desc_df.collect())
    assert asc_df.select("lane").distinct().count() == 16
    assert "Sort" not in get_executed_plan(add_salt(df, "16", "lane"))


@pytest.mark.parametrize("n_partitions", [1, 96])
def test_shuffle_lookup_spreads_hot_key_across_partitions(
    spark, no_broadcasts, n_partitions
):
    df = spark.range(0, 24_000, 1, n_partitions).selectExpr(
        "IF(id % 2 = 0, 7L, id) AS id"
    )
    table = KeyedTable.compute(
        spark.range(24_000).withColumn("value", -F.col("id")), ["id"]
    )
    with override_setting(spark, "spark.sql.shuffle.partitions", "12"):
        assert largest_task_share(spark, lookup(df, table)) < 0.12


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.floats(-1e12, 1e12) | st.sampled_from([1.0, 1.0 + 1e-15]), min_size=1)
)
def test_exact_quantiles_match_numpy(spark, values):
    df = create_literal_table(spark, [(value,) for value in values], "value double")
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    actual = exact_quantiles(
        df, "0", "value", {0: (min(values), max(values))}, probabilities
    )[0]
    assert actual.n == len(values)
    assert actual.values == pytest.approx(
        np.quantile(values, probabilities), rel=1e-9, abs=1e-3
    )


@pytest.mark.parametrize(
    "guess", [None, IntervalEstimate(10**8, 10**9, 20_000), IntervalEstimate(-9, -1, 5)]
)
def test_order_statistics_are_exact_for_any_initial_estimate(spark, guess):
    df = spark.range(100_000).selectExpr("IF(id % 3 = 0, 49L, id * id) AS value")
    sorted_values = sorted(value for (value,) in df.collect())
    ranks = [0, 20, 45_000, 99_998]
    actual = order_statistics(
        df, "0", "value", {0: (0, 2**60)}, lambda *_: ranks, guess
    )[0]
    for rank in ranks:
        assert actual.at[rank].value == sorted_values[rank]
        assert actual.at[rank].ties_after == sorted_values[rank + 1 :].count(
            sorted_values[rank]
        )


def test_prefix_sums_exclude_ties(spark, either_join):
    rng = random.Random(1)
    rows = [
        (rng.choice([1, 1, 2, 3, None]), rng.choice([50, rng.randrange(100)]), float(i))
        for i in range(400)
    ]
    sum_specs = {(): {"n_all": "1L"}, ("key",): {"own": "amount"}}
    df = create_literal_table(spark, rows, "key long, ts long, amount double")
    expected = [
        (
            key,
            ts,
            amount,
            sum(other[1] < ts for other in rows),
            float(sum(other[2] for other in rows if other[1] < ts and other[0] == key)),
        )
        for key, ts, amount in rows
    ]
    assert_same_rows(with_prefix_sums(df, "ts", sum_specs), expected)


def test_prefix_sums_spread_hot_key_and_timestamp_across_partitions(spark):
    df = spark.range(0, 24_000, numPartitions=12).selectExpr(
        "1 AS key", "IF(id % 2 = 0, 7L, id) AS ts"
    )
    with override_setting(spark, "spark.sql.shuffle.partitions", "12"):
        summed_df = with_prefix_sums(df, "ts", {("key",): {"n": "1L"}})
        assert largest_task_share(spark, summed_df) < 0.25


def test_group_medians(spark):
    rng = random.Random(2)
    groups = {
        n: [rng.choice([1.0, 2.0, rng.random()]) for _ in range(n)]
        for n in range(1, 30)
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    medians_df = group_medians(
        create_literal_table(spark, rows, "key long, value double"), "key", "value"
    )
    assert_same_rows(
        medians_df, [(key, statistics.median(values)) for key, values in groups.items()]
    )


def test_global_rank_is_contiguous_across_range_partitions(spark):
    with override_setting(spark, "spark.sql.adaptive.enabled", "false"):
        ranked_df = global_rank(spark.range(500), [F.desc("id")])
    assert_same_rows(ranked_df, [(i, 499 - i) for i in range(500)])


def test_top_k_per_group_applies_limit_before_shuffle(spark):
    top_df = top_k_per_group(
        spark.range(100).withColumn("key", F.col("id") % 2), ["key"], ["id"], 2
    )
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)
    assert_same_rows(top_df, [(0, 0, 1), (2, 0, 2), (1, 1, 1), (3, 1, 2)])


def test_session_continues_when_gap_equals_timeout(spark):
    start_by_ts = {0: 0, 9: 0, 19: 0, 29: 0, 40: 40, 49: 40, 60: 60}
    events = [(1, ts) for ts in start_by_ts] * 2 + [(2, 5)]
    events_df = create_literal_table(spark, events, "user long, ts long").select(
        "*", session_slot(gap=10)
    )
    ts_bounds = (F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    slots_df = with_session_start(
        events_df.groupBy("user", "slot").agg(*ts_bounds), ["user"], gap=10
    )
    actual_df = events_df.join(slots_df, ["user", "slot"]).select(
        "user", "ts", "start_ts"
    )
    assert_same_rows(
        actual_df,
        [(1, ts, start) for ts, start in start_by_ts.items()] * 2 + [(2, 5, 5)],
    )


def test_next_event_matches_nested_loop_join(spark, either_join):
    rng = random.Random(3)
    events = [(rng.randrange(4), rng.randrange(200), i) for i in range(60)]
    probes = [(rng.randrange(5), rng.randrange(200)) for _ in range(400)]
    actual_df = with_next_event(
        create_literal_table(spark, probes, "key long, ts long"),
        create_literal_table(spark, events, "key long, ts long, number long"),
        by=["key"],
        within=10,
        fields=["number"],
    )
    expected = []
    for key, ts in probes:
        matches = [
            event[1:]
            for event in events
            if event[0] == key and 0 <= event[1] - ts <= 10
        ]
        expected.append((key, ts, *min(matches, default=(None, None))))
    assert_same_rows(actual_df.select("key", "ts", "next_event.*"), expected)


def test_connected_components_handle_long_chains_with_random_ids(spark, monkeypatch):
    monkeypatch.setattr("halfstar.operators.graph.TASK_LINKS", 50)
    nodes = random.Random(4).sample(range(-500, 500), 300)
    chains = [nodes[:200], nodes[200:297], nodes[297:299]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:], strict=False)]
    edges += [(nodes[299], nodes[299]), edges[0][::-1]]
    # Disable AQE so the edges stay spread across partitions and no single task sees the full graph.
    with override_setting(spark, "spark.sql.adaptive.enabled", "false"):
        roots = find_component_roots(
            create_literal_table(spark, edges, "a long, b long")
        )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_same_rows(roots.frame, expected)


def test_k_core_iteratively_prunes_dangling_path(spark):
    cycle_edges = [(0, 0), (0, 1), (1, 0), (1, 1)]
    path_edges = [(n, n - step) for n in range(2, 6) for step in (0, 1)]
    core_df = bipartite_core(
        create_literal_table(spark, cycle_edges + path_edges, "a long, b long"),
        min_links=2,
    )
    assert_same_rows(core_df, [(0, 0, 2, 2), (0, 1, 2, 2), (1, 0, 2, 2), (1, 1, 2, 3)])


def reference_k_core(edges, min_degree):
    def count_degrees(pairs):
        return Counter(node for pair in pairs for node in enumerate(pair))

    core_edges = edges
    while (
        min((degrees := count_degrees(core_edges)).values(), default=min_degree)
        < min_degree
    ):
        core_edges = [
            (a, b)
            for a, b in core_edges
            if min(degrees[0, a], degrees[1, b]) >= min_degree
        ]
    return [
        (*node, degree, count_degrees(edges)[node]) for node, degree in degrees.items()
    ]


def test_k_core_of_long_chain_has_bounded_jobs_and_reads(spark):
    edges = [(0, 0), (0, 1), (1, 0), (1, 1)] + [
        (n, n - k) for n in range(2, 2_000) for k in (0, 1)
    ]
    staged_df = stage(create_literal_table(spark, edges, "a long, b long"))
    with work_done(spark) as metrics:
        core_df = bipartite_core(staged_df, min_links=2, task_links=1_000)
    assert_same_rows(core_df, reference_k_core(edges, 2))
    assert metrics["jobs"] < 80 and metrics["read"] < 25 * len(edges)


def test_k_core_of_random_graph_matches_reference_with_small_tasks(spark):
    rng = random.Random(5)
    edges = sorted({(rng.randrange(150), rng.randrange(100)) for _ in range(450)})
    core_df = bipartite_core(
        create_literal_table(spark, edges, "a long, b long"),
        min_links=3,
        task_links=150,
    )
    assert_same_rows(core_df, reference_k_core(edges, 3))


def test_k_core_can_be_empty(spark):
    assert bipartite_core(
        create_literal_table(spark, [(1, 1)], "a long, b long"), min_links=2
    ).isEmpty()


@pytest.mark.parametrize("n_distinct", [2_000, 100, 4])
def test_bootstrap_weights_duplicate_rows_independently(spark, n_distinct):
    df = spark.range(2_000).selectExpr(
        f"id % {n_distinct} AS key", "double(id % 4) AS value"
    )
    means = defaultdict(list)
    for n_partitions in (1, 3):
        means_df = bootstrap_means(df.repartition(n_partitions), "value", ["key"], 400)
        means[n_partitions] = [mean for _, mean in sorted(means_df.collect())]
    assert means[1] == means[3]
    assert np.std(means[1]) == pytest.approx(
        np.std([0, 1, 2, 3]) / 2_000**0.5, rel=0.15
    )


def test_staging_scope_deletes_only_its_own_files(spark):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    outer_paths = get_input_paths(stage(spark.range(3)))
    with staging_scope():
        inner_paths = get_input_paths(stage(spark.range(5)))
        assert inner_paths and all(path.exists() for path in inner_paths)
    assert not any(path.exists() for path in inner_paths)
    assert all(path.exists() for path in outer_paths)
    assert outer_paths[0].is_relative_to(urlparse(shared_folder(spark)).path)


def test_iteration_stager_retains_only_last_two_iterations(spark):
    stager, staged_paths = IterationStager(), []
    for _ in range(4):
        with stager.next():
            staged_paths.append(
                Path(urlparse(stage(spark.range(3)).inputFiles()[0]).path)
            )
    assert [path.exists() for path in staged_paths] == [False, False, True, True]


def fake_session(master, conf):
    """Return a stub session, since a running one cannot change its master or checkpoint setting."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        shared_folder(fake_session("yarn", {CHECKPOINT_SETTING: "/shared"}))
        == "/shared"
    )


def test_checkpoint_dir_is_required_outside_local_mode():
    assert Path(shared_folder(fake_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(fake_session("yarn", {}))

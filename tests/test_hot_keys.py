"""Tests for operator correctness and skew handling when one key holds a third of the rows."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from docmart.feeds import EXPORT_FEED
from docmart.mart import Mart
from docmart.operators import graphs, ordered
from docmart.operators.lookups import join_lookup, anti_join_history
from docmart.reports import views
from tests.support.results import assert_same_rows, rows_of

ORDER = ["place", "id"]


def preceding_rows_window():
    return (
        Window.partitionBy("key")
        .orderBy(*ORDER)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@pytest.fixture(scope="module")
def rows(spark):
    """Two hot keys (one null) among many small groups; `place` has duplicates and nulls."""
    return spark.range(6000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 400) END AS key",
        "nullif(pmod(hash(id), 50), 7) AS place",
        "id",
        "if(id % 701 = 0, id, NULL) AS rare",
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark SQL settings for the duration of a test."""
    original_conf = {}

    def set_conf(**options):
        for option, value in options.items():
            key = "spark.sql." + option.replace("_", ".")
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def test_row_numbers_match_window_function(rows):
    expected_df = rows.withColumn("no", F.count("*").over(preceding_rows_window()) + 1)
    assert_same_rows(
        ordered.add_row_numbers(rows, ["key"], ORDER, "no"), rows_of(expected_df)
    )


def test_previous_non_null_propagates_across_all_null_slices(rows):
    expected_df = rows.withColumn(
        "last", F.last("rare", ignorenulls=True).over(preceding_rows_window())
    )
    result_df = ordered.add_previous_non_null(
        rows, ["key"], ORDER, F.col("rare"), "last"
    )
    assert_same_rows(result_df, rows_of(expected_df))


@pytest.mark.parametrize("rows_without_cuts", [0, 6000])
def test_prefix_sums_span_entire_table(rows, monkeypatch, rows_without_cuts):
    monkeypatch.setattr(ordered, "_ROWS_WITHOUT_CUTS", rows_without_cuts)
    result_df, totals = ordered.add_prefix_sums(rows, ["id"], before=F.col("id"))
    assert totals == {"before": sum(range(6000))}
    assert_same_rows(
        result_df.select("id", "before"),
        zip(range(6000), accumulate(range(6000), initial=0)),
    )


def test_concat_preserves_order_for_hot_keys(rows):
    fragments_df = rows.withColumn("text", F.expr("concat(id, ' ')"))
    expected_df = fragments_df.groupBy("key").agg(
        F.expr("listagg(text) WITHIN GROUP (ORDER BY place, id)")
    )
    assert_same_rows(
        ordered.concat_in_order(fragments_df, ["key"], ORDER, "text"),
        rows_of(expected_df),
    )


def test_hot_key_sort_is_split_across_tasks(rows, settings):
    settings(shuffle_partitions=64, adaptive_coalescePartitions_enabled=False)
    numbered_df = ordered.add_row_numbers(rows, ["key"], ORDER, "no")
    per_task = numbered_df.withColumn("task", F.spark_partition_id()).groupBy("task")
    assert (
        max(row[1] for row in per_task.agg(F.count("*"), F.max("no")).collect()) < 700
    )


def test_hot_key_joins_split_skewed_partitions(spark, settings):
    settings(
        shuffle_partitions=32,
        autoBroadcastJoinThreshold=-1,
        adaptive_forceOptimizeSkewedJoin=False,
        adaptive_skewJoin_skewedPartitionThresholdInBytes="20k",
        adaptive_advisoryPartitionSizeInBytes="20k",
    )
    children_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id AS row_id", "if(id % 3 = 0, 0, id) AS parent_id", "md5(string(id)) AS text"
    )
    mart = Mart(
        spark,
        EXPORT_FEED,
        lambda t: children_df.selectExpr("*", *(f"text {c}" for c in t.columns)),
    )
    counts_df = children_df.groupBy("parent_id").count()

    for joined_df, num_joins in [
        (join_lookup(children_df, counts_df, ["parent_id"]), 1),
        (views.build_code_view(mart), 2),
    ]:
        assert joined_df.toArrow().num_rows == 90_000
        assert (
            joined_df._jdf.queryExecution().executedPlan().toString().count("skew=true")
            == num_joins
        )


def test_anti_join_history_is_null_safe(spark):
    batch_df = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "key string")
    history_df = spark.createDataFrame([("a",), ("a",), (None,)], "key string")
    assert_same_rows(anti_join_history(batch_df, history_df, ["key"]), [("b",), ("b",)])


def test_connected_components_span_partitions(spark, settings):
    settings(adaptive_coalescePartitions_enabled=False)
    nodes = random.Random(1).sample(range(10_000), 900)
    chain = nodes[:500]
    star = nodes[500:800]
    cycle = nodes[800:]
    edges = [
        *zip(chain, chain[1:]),
        *((n, max(star)) for n in star),
        *zip(cycle, cycle[1:] + cycle),
    ]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:50], (1, None)], "one int, other int"
    )
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
    ]
    assert_same_rows(graphs.connected_components(edges_df), expected)


def test_find_roots_resolves_long_chains_but_not_cycles(spark):
    chain = [(0, None), *((node, node - 1) for node in range(1, 150))]
    rootless = [
        (200, 999),
        (201, 200),
        (300, 300),
        (400, 401),
        (401, 402),
        (402, 400),
        (403, 400),
    ]
    roots_df = graphs.find_roots(
        spark.createDataFrame(chain + rootless, "node int, parent int")
    )
    expected = [(node, 0, node) for node, _ in chain] + [
        (node, None, None) for node, _ in rootless
    ]
    assert_same_rows(roots_df, expected)

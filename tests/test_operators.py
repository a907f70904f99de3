"""Tests for general-purpose operators, including skewed groups and long chains of connected nodes."""

import random
from collections import Counter
from itertools import groupby
from statistics import median

import pytest
from pyspark.sql import functions as F

from jobloom.operators import deliveries, facets, joins, salting
from jobloom.operators.columns import (
    conform_to_schema,
    drop_duplicate_columns,
    move_columns_first,
    literal_rows,
    union_all,
)
from jobloom.operators.components import connect
from jobloom.operators.history import detect_field_changes
from jobloom.operators.market import pay_by_domain
from jobloom.operators.ranking import running_total
from jobloom.operators.sightings import current_postings
from jobloom.operators.sketches import estimate_daily, frequent_values
from tests.support import brute_rows
from tests.support.compare import assert_same_rows, collect_column, collect_rows
from tests.support.tables import create_df, make_feed_row


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that groups span multiple partitions even in small shuffles."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_union_all_aligns_different_schemas_by_name(spark):
    left = literal_rows(spark, [(1, "x")], "id int, `a.b` string")
    right = literal_rows(spark, [(True, "two")], "flag boolean, id string")
    union_df = move_columns_first(union_all([left, right]), ["flag"])
    assert union_df.columns == ["flag", "id", "a.b"]
    assert collect_rows(union_df) == [
        {"flag": None, "id": "1", "a.b": "x"},
        {"flag": True, "id": "two", "a.b": None},
    ]


def test_drop_duplicate_columns_keeps_first_occurrence(spark):
    df = literal_rows(spark, [(1, 2, 3)], "a int, b int, c int").toDF("a", "b", "a")
    assert collect_rows(drop_duplicate_columns(df)) == [{"a": 1, "b": 2}]


def test_conform_to_schema_casts_and_adds_missing_columns(spark):
    df = conform_to_schema(
        literal_rows(spark, [(7, "x")], "job_id int, extra string"),
        "job_id string, n bigint",
    )
    assert collect_rows(df) == [{"job_id": "7", "extra": "x", "n": None}]


def test_running_total_accumulates_across_partitions(spark, many_partitions):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", None, None, "a", "z"]),
            position,
            rng.randrange(-5, 9),
        )
        for position in range(600)
    ]
    totals = Counter()
    running = Counter()
    expected = []
    for group, _, value in rows:
        totals[group] += value
    for group, position, value in rows:
        running[group] += value
        expected.append(
            {
                "group": group,
                "place": position,
                "value": value,
                "sum": running[group],
                "all": totals[group],
            }
        )
    df = literal_rows(
        spark, rng.sample(rows, len(rows)), "group string, place int, value int"
    )
    assert_same_rows(
        running_total(df, ["group"], ["place"], F.col("value"), "sum", "all"), expected
    )


@pytest.mark.parametrize(("hot_rows", "most_hot"), [(1000, 5), (3, 5), (3, 1)])
def test_group_aggregate_is_independent_of_salting_thresholds(
    spark, monkeypatch, hot_rows, most_hot
):
    monkeypatch.setattr(salting, "HOT_GROUP_ROWS", hot_rows)
    monkeypatch.setattr(salting, "MAX_HOT_GROUPS", most_hot)
    sizes = {"hot": 90, "warm": 8, "pair": 2, "single": 1}
    members = [
        (group, member) for group, size in sizes.items() for member in range(size)
    ]
    df = literal_rows(spark, members, "group string, member int")
    expected = [
        {"group": group, "member": member, "size": sizes[group]}
        for group, member in members
    ]
    assert_same_rows(
        salting.with_group_aggregate(df, "group", "member", F.count, "size"), expected
    )


@pytest.mark.parametrize("hot_rows", [20, 5000])
def test_connected_components_handle_long_chains_and_large_groups(
    spark, many_partitions, monkeypatch, hot_rows
):
    monkeypatch.setattr(salting, "HOT_GROUP_ROWS", hot_rows)
    rng = random.Random(2)
    chain = rng.sample(range(700), 700)
    memberships = [
        (member, link) for link in range(699) for member in chain[link : link + 2]
    ]
    memberships += [(member, -1) for member in range(1000, 1600)]
    memberships += [
        (rng.randrange(1590, 2200), 1000 + rng.randrange(400)) for _ in range(700)
    ]
    clusters = brute_rows.assign_clusters(memberships)
    expected = [
        {"node": node, "parent": min(cluster)}
        for node, cluster in clusters.items()
        if node != min(cluster)
    ]
    assert_same_rows(
        connect(
            literal_rows(spark, memberships, "member int, link int"), "link", "member"
        ),
        expected,
    )


@pytest.mark.parametrize("hot_rows", [10, 5000])
@pytest.mark.parametrize("spacing", [1, 1 << 13, 1 << 18, 1 << 40, 1 << 54])
def test_field_changes_are_counted_across_blocks_for_any_id_spacing(
    spark, monkeypatch, spacing, hot_rows
):
    monkeypatch.setattr(salting, "HOT_GROUP_ROWS", hot_rows)
    titles = random.Random(spacing).choices(
        ["Chef", " CHEF ", "Head  Chef", "N/A"], k=200
    )
    rows = [
        make_feed_row((n - 100) * spacing, job_url="u", title=title, company="Oak")
        for n, title in enumerate(titles)
    ]
    values = [" ".join(title.split()) for title in titles if title != "N/A"]
    (conflict,) = collect_rows(
        detect_field_changes(
            create_df(spark, "posting_feed", rows + rows[:50]), ["title", "company"]
        )
    )
    assert (conflict["versions"], conflict["changes"]) == (
        2,
        len(list(groupby(values, str.lower))) - 1,
    )
    assert (conflict["first_seen_value"], conflict["last_seen_value"]) == (
        values[0],
        values[-1],
    )


def test_median_is_exact_when_domain_spans_partitions(spark, many_partitions):
    rng = random.Random(3)
    pay = {
        domain: [rng.randrange(300) for _ in range(size)]
        for domain, size in zip("abcd", (1, 2, 401, 400))
    }
    rows = [
        make_feed_row(0, domain_l1=domain, compensation=f"Rs {n} a day")
        for domain in pay
        for n in pay[domain]
    ]
    medians = {
        row["domain"]: row["median_pay"]
        for row in collect_rows(pay_by_domain(create_df(spark, "posting_feed", rows)))
    }
    assert medians == {domain: median(amounts) for domain, amounts in pay.items()}


@pytest.mark.parametrize("partitions", [1, 5])
def test_current_postings_keeps_entire_latest_row_for_any_partitioning(
    spark, partitions
):
    rows = [
        make_feed_row(
            1, job_url="u", scraped_at="2026-01-03T05:45:00+05:45", company="Oak"
        ),
        make_feed_row(2, job_url="u", scraped_at="2026-01-03"),
        make_feed_row(3, job_url="u", scraped_at="2026-01-02"),
        make_feed_row(4, job_url="u"),
    ]
    (latest,) = collect_rows(
        current_postings(create_df(spark, "posting_feed", rows).repartition(partitions))
    )
    assert (latest["feed_id"], latest["company"]) == (2, None)


@pytest.mark.parametrize("bound", [0, 1 << 20])
def test_filter_new_keys_returns_same_rows_with_and_without_broadcast(
    spark, monkeypatch, bound
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", bound)
    assert sorted(
        collect_column(
            joins.filter_new_keys(spark.range(5), spark.range(2, 99), ["id"]), "id"
        )
    ) == [0, 1]


@pytest.mark.parametrize("bound", [1, 100])
def test_latest_cycle_rows_match_whether_inlined_or_joined(spark, monkeypatch, bound):
    monkeypatch.setattr(deliveries, "MAX_INLINED_PORTALS", bound)
    rows = [
        make_feed_row(1, cycle_id=2),
        make_feed_row(2, cycle_id=1),
        make_feed_row(3, "elm", cycle_id=1),
    ]
    assert sorted(
        collect_column(
            deliveries.latest_cycle_rows(create_df(spark, "posting_feed", rows)),
            "feed_id",
        )
    ) == [1, 3]


def test_sketches_stay_within_error_bounds_at_capacity(spark):
    id_col = F.col("id")
    value = (
        F.when(id_col % 100 == 0, "common")
        .when(id_col % 250 == 1, "rare")
        .otherwise(id_col.cast("string"))
    )
    df = spark.range(400_000, numPartitions=4).select(value.alias("value"))
    (frequent,) = collect_rows(frequent_values(df, {"value": F.col("value")}))
    assert frequent["value"] == "common" and abs(frequent["approx_rows"] - 4000) <= 1000

    observations_df = df.selectExpr(
        "1 AS day",
        "'alder' AS source",
        "value AS global_key",
        "string(NULL) AS company",
    )
    (estimate,) = collect_rows(estimate_daily(observations_df))
    assert (
        estimate["approx_postings"] == pytest.approx(394_402, rel=0.05)
        and estimate["approx_companies"] == 0
    )


@pytest.mark.parametrize("bound", [0, joins.MAX_BROADCAST_BYTES])
def test_left_join_lookup_keeps_all_rows_with_and_without_broadcast(
    spark, monkeypatch, bound
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", bound)
    df = spark.range(3).select(F.struct("id").alias("key"))
    lookup_df = spark.range(2, 4).select(
        F.struct("id").alias("key"), (-F.col("id")).alias("value")
    )
    assert dict(
        joins.left_join_lookup(df, lookup_df, "key").select("key.id", "value").collect()
    ) == {0: None, 1: None, 2: -2}


@pytest.mark.parametrize("bound", [0, facets.FEW_OPTIONS])
def test_facet_option_numbering_matches_for_single_and_multiple_tasks(
    spark, monkeypatch, many_partitions, bound
):
    monkeypatch.setattr(facets, "FEW_OPTIONS", bound)
    df = literal_rows(
        spark,
        [("b", "z"), ("B", None), (" a", "N/A"), ("b", "z")],
        "x string, y string",
    )
    options_df = facets.list_options(df, ["x", "y"]).orderBy("facet", "option_no")
    assert options_df.collect() == [
        ("x", "a", 1, 1),
        ("x", "B", 2, 1),
        ("x", "b", 3, 2),
        ("y", "z", 1, 2),
    ]
    assert dict(options_df.dtypes)["option_no"] == "bigint"

"""Test queries with no SQL equivalent against brute-force implementations, error bounds or held-out accuracy."""

from collections import Counter, defaultdict
from datetime import date
from statistics import mode

from jobloom.plans import enrichment, ingestion, market, master, sql
from jobloom.schema import MASTER_COLUMNS
from jobloom.sources.warehouse import Warehouse
from tests.support import brute_rows
from tests.support.brute_rows import (
    clean_text,
    read_feed_rows,
    get_source_name,
    normalize_whitespace,
)
from tests.support.compare import assert_same_rows, collect_rows, run_sql


def assert_close(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_collection_cycle(spark, data_dir):
    assert_same_rows(
        ingestion.collection_cycle(spark, data_dir),
        brute_rows.build_cycle_report(data_dir),
    )


def test_link_posting_identities(spark, data_dir):
    memberships = []
    for row in read_feed_rows(data_dir):
        content_key = [
            normalize_whitespace(clean_text(row[name]) or "").lower()
            for name in ("title", "company", "location")
        ]
        for match_key in (
            [row["key"]],
            [get_source_name(row, row["portal"]), clean_text(row["job_id"])],
            content_key,
        ):
            if all(match_key):
                memberships.append((row["key"], tuple(match_key)))
    expected = [
        {"global_key": key, "cluster_key": min(cluster), "cluster_size": len(cluster)}
        for key, cluster in brute_rows.assign_clusters(memberships).items()
    ]
    assert_same_rows(master.link_posting_identities(spark, data_dir), expected)


def test_reload_published_csv(spark, data_dir, tmp_path):
    reloaded_df = master.reload_published_csv(spark, data_dir, str(tmp_path))
    expected = []
    for row in collect_rows(
        Warehouse(spark, str(tmp_path)).table("master").read().select(*MASTER_COLUMNS)
    ):
        values = {
            name: clean_text(cell)
            for name, cell in row.items()
            if isinstance(cell, str)
        }
        scraped_at = row["scraped_at"]
        expected.append(
            row
            | values
            | {
                "status": "ok" if scraped_at else "undated",
                "day": scraped_at and scraped_at.date(),
            }
        )
    assert_same_rows(reloaded_df, expected)


def test_approx_daily_postings(spark, data_dir):
    groups = defaultdict(list)
    for row in read_feed_rows(data_dir):
        if row["time"]:
            groups[row["time"].date(), get_source_name(row, row["portal"])].append(row)
    estimates = collect_rows(market.approx_daily_postings(spark, data_dir))
    assert sorted((row["day"], row["source"]) for row in estimates) == sorted(groups)
    for estimate in estimates:
        rows = groups[estimate["day"], estimate["source"]]
        assert estimate["row_count"] == len(rows)
        assert_close(estimate["approx_postings"], len({row["key"] for row in rows}))
        assert_close(
            estimate["approx_companies"],
            len({clean_text(row["company"]) for row in rows} - {None}),
        )


def test_approx_rolling_postings(spark, data_dir):
    keys_by_day = defaultdict(list)
    for row in read_feed_rows(data_dir):
        if row["time"]:
            keys_by_day[row["time"].date()].append(row["key"])
    estimates = collect_rows(market.approx_rolling_postings(spark, data_dir))
    assert sorted((row["day"], row["range_days"]) for row in estimates) == [
        (day, days) for day in sorted(keys_by_day) for days in (7, 30, 90)
    ]
    for estimate in estimates:
        days = [
            day
            for day in keys_by_day
            if 0 <= (estimate["day"] - day).days < estimate["range_days"]
        ]
        keys = [key for day in days for key in keys_by_day[day]]
        assert estimate["row_count"] == len(keys)
        assert_close(estimate["approx_postings"], len(set(keys)))


def test_approx_frequent_values(spark, data_dir):
    estimates = collect_rows(market.approx_frequent_values(spark, data_dir))
    rows = read_feed_rows(data_dir)
    for dimension in ("job_url", "company", "location"):
        counts = Counter(filter(None, (clean_text(row[dimension]) for row in rows)))
        reported = [row for row in estimates if row["dimension"] == dimension]
        values = {row["value"] for row in reported}
        assert len(values) == len(reported)
        assert values >= {
            value for value, count in counts.items() if count >= 0.01 * counts.total()
        }
        for row in reported:
            assert row["total_rows"] == counts.total()
            assert counts[row["value"]] >= 0.005 * counts.total()
            assert abs(row["approx_rows"] - counts[row["value"]]) <= max(
                0.0025 * counts.total(), 1
            )


def test_approx_salary_quantiles(spark, data_dir):
    salaries = {
        row["feed_id"]: row
        for row in run_sql(data_dir, sql.build_statement("parse_salary")).to_pylist()
    }
    pay_by_country = defaultdict(list)
    for posting in brute_rows.get_latest_postings(data_dir):
        salary = salaries[posting["feed_id"]]
        if (salary["currency"], salary["period"]) == ("NPR", "month") and salary[
            "salary_min"
        ] is not None:
            pay_by_country[clean_text(posting["country"]) or "Unknown"].append(
                salary["salary_min"]
            )
    estimates = collect_rows(market.approx_salary_quantiles(spark, data_dir))
    assert sorted((row["country"], row["percentile"]) for row in estimates) == [
        (country, percentile)
        for country in sorted(pay_by_country)
        for percentile in (10, 25, 50, 75, 90)
    ]
    for estimate in estimates:
        values = sorted(pay_by_country[estimate["country"]])
        target_rank, tolerance = (
            len(values) * estimate["percentile"] / 100,
            0.01 * len(values) + 1,
        )
        assert estimate["postings"] == len(values)
        assert estimate["approx_pay"] in [
            pay
            for rank, pay in enumerate(values, 1)
            if abs(rank - target_rank) <= tolerance
        ]


def test_learned_domain_backfill(spark, data_dir, tmp_path):
    result_df = enrichment.learned_domain_backfill(spark, data_dir, str(tmp_path))
    postings = {row["key"]: row for row in brute_rows.get_latest_postings(data_dir)}
    expected = [
        {
            "global_key": key,
            "stored_domain": clean_text(row["domain_l1"]),
            "split": (
                ("train" if row["feed_id"] % 5 else "test")
                if clean_text(row["domain_l1"])
                else "unlabelled"
            ),
        }
        for key, row in postings.items()
    ]
    assert_same_rows(result_df.select("global_key", "stored_domain", "split"), expected)

    rows = collect_rows(result_df)
    train_label_counts = Counter(
        row["stored_domain"] for row in rows if row["split"] == "train"
    )
    assert all(
        row["predicted_domain"] in train_label_counts and 0 <= row["confidence"] <= 1
        for row in rows
    )
    test_rows = [row for row in rows if row["split"] == "test"]
    accuracy = sum(
        row["predicted_domain"] == row["stored_domain"] for row in test_rows
    ) / len(test_rows)
    assert (
        Warehouse(spark, str(tmp_path))
        .table("predicted_domains")
        .latest()
        .notes["accuracy"]
        == accuracy
    )
    if train_label_counts.total() >= 1000:
        assert accuracy >= 0.75


def test_classifier_beats_majority_baseline_on_small_training_set(spark, sample_dir):
    rows = collect_rows(enrichment.learned_domain_backfill(spark, sample_dir))
    majority_label = mode(
        row["stored_domain"] for row in rows if row["split"] == "train"
    )
    test_rows = [row for row in rows if row["split"] == "test"]
    correct_count = sum(
        row["predicted_domain"] == row["stored_domain"] for row in test_rows
    )
    assert correct_count > sum(
        row["stored_domain"] == majority_label for row in test_rows
    )

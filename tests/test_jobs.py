"""Tests for the side outputs and error handling of the batch jobs.

File corruption and step failures are simulated.
"""

import json
from pathlib import Path

import pytest
from jobloom.jobs.learning import publish_predicted_domains
from jobloom.operators.sightings import with_global_key
from jobloom.operators.taxonomy import Taxonomy
from jobloom.plans import crawling, ingestion, master, quality
from tests.support import awkward
from tests.support.compare import assert_same_rows, collect_column, collect_rows
from tests.support.files import (
    corrupt_parquet_pages,
    read_lines,
    read_parquet_in_file_order,
)
from tests.support.tables import (
    create_df,
    read_rows,
    make_feed_row,
    utc,
    write_table,
    write_tables,
)


@pytest.fixture
def seeded(warehouse):
    write_tables(warehouse.seed_dir, **awkward.tables())
    return warehouse


@pytest.fixture
def taxonomy(spark, seeded):
    return Taxonomy.read(spark, seeded.seed_dir)


def run(query, warehouse, **options):
    return query(warehouse.spark, warehouse.seed_dir, warehouse.root.path, **options)


def make_failing_step(error):
    def raise_error(*args, **kwargs):
        raise error

    return raise_error


def test_collection_cycle_rejects_unknown_portal(seeded):
    with pytest.raises(ValueError, match="Unknown portal 'elm'"):
        run(ingestion.collection_cycle, seeded, portal="elm")


def test_quality_report_publishes_three_outputs_and_skips_corrupt_datasets(seeded):
    corrupt_parquet_pages(Path(seeded.seed_dir) / "stored_birch.parquet")
    run(quality.quality_report, seeded)
    report = seeded.table("reports/quality").latest()
    summary = read_parquet_in_file_order(report.location("summary"))
    assert summary == sorted(summary, key=lambda row: row["overall_sparsity"])
    assert set(collect_column(report.read("missing_by_column"), "dataset")) == {
        "alder",
        "cedar",
        "master",
    }
    (meta,) = collect_rows(report.read("meta"))
    assert (meta["generated_at"], meta["seed_dir"]) == (
        summary[0]["generated_at"],
        seeded.seed_dir,
    )


def test_quality_report_skips_invalid_master_parquet_file(seeded):
    (Path(seeded.seed_dir) / "master_records.parquet").write_bytes(
        b"not a table" * 50_000
    )
    assert sorted(collect_column(run(quality.quality_report, seeded), "dataset")) == [
        "alder",
        "birch",
        "cedar",
    ]


def test_refresh_master_is_idempotent(seeded):
    first_df = run(master.refresh_master, seeded)
    assert set(collect_column(first_df, "action")) == {
        "added",
        "replaced",
        "kept",
        "untouched",
    }
    second_df = run(master.refresh_master, seeded)
    assert (
        set(collect_column(second_df, "action")) == {"kept", "untouched"}
        and second_df.count() == first_df.count()
    )


def test_accepted_and_quarantined_rows_reconcile_with_feed(seeded):
    violations_df = run(ingestion.validate_feed, seeded)
    validated_df = seeded.table("validated_feed").read()
    assert_same_rows(
        validated_df.drop("verdict"), read_rows(seeded.seed_dir, "posting_feed")
    )
    quarantined_df = validated_df.filter("verdict = 'quarantined'")
    assert set(collect_column(quarantined_df, "feed_id")) == set(
        collect_column(violations_df.filter("rejected"), "feed_id")
    )


def test_malformed_records_preserve_raw_text(seeded):
    run(master.load_master_csv, seeded)
    raw_records = {
        row["record_no"]: row["record"]
        for row in read_rows(seeded.seed_dir, "master_records")
    }
    quarantined = read_parquet_in_file_order(
        seeded.table("loaded_master").latest().location() / "status=malformed"
    )
    assert quarantined and all(
        row["record"] == raw_records[row["record_no"]] for row in quarantined
    )


def test_json_export_replaces_previous_export(warehouse):
    for job_url in ("stale", "fresh"):
        write_table(
            warehouse.seed_dir,
            "posting_feed",
            [make_feed_row(1, job_url=job_url), make_feed_row(2, "", job_id="7")],
        )
        assert sorted(
            collect_column(run(master.export_postings_json, warehouse), "portal")
        ) == ["", "alder"]
    (line,) = read_lines(
        warehouse.table("exports/json").latest().location() / "portal=alder"
    )
    assert (
        json.loads(line)["global_key"] == "fresh" and json.loads(line)["title"] is None
    )


def test_latest_keys_are_written_in_arrival_order(warehouse):
    rows = [
        make_feed_row(feed_id, job_url=url)
        for feed_id, url in [(3, "é"), (1, "z"), (2, "a\nb"), (1, "z"), (4, "z")]
    ]
    write_table(warehouse.seed_dir, "posting_feed", rows)
    run(ingestion.latest_key_audit, warehouse)
    assert read_lines(
        warehouse.table("latest_keys").latest().location() / "portal=alder"
    ) == ["z", "a%0Ab", "é", "z"]


def test_only_days_with_alerts_are_published(seeded):
    daily_df = run(quality.row_drop_alerts, seeded)
    assert_same_rows(
        seeded.table("reports/row_drop_alerts").read(),
        [row for row in collect_rows(daily_df) if row["alert"]],
    )


def test_crawl_ingestion_records_urls_and_failures_and_is_idempotent(seeded):
    first_run_rows = collect_rows(run(crawling.ingest_crawled_pages, seeded))
    failure_reasons = set(collect_column(seeded.quarantine("pages").read(), "status"))
    assert failure_reasons == {"empty", "challenge", "login", "incomplete", "no_job_id"}
    published_urls = read_lines(
        seeded.table("collected_urls").latest().location() / "portal=birch"
    )
    collected_df = run(crawling.collect_job_urls, seeded).filter(
        "portal = 'birch' AND within_limit"
    )
    assert published_urls == collect_column(
        collected_df.orderBy("crawl_id", "url_rank"), "job_url"
    )
    assert_same_rows(
        run(crawling.ingest_crawled_pages, seeded),
        [row | {"inserted": False} for row in first_run_rows],
    )


def test_holdout_labels_do_not_leak_into_training(spark, warehouse):
    def make_posting(feed_id):
        title, domain = [("Staff Nurse", "Healthcare"), ("Audit Clerk", "Finance")][
            feed_id % 2
        ]
        return make_feed_row(
            feed_id,
            job_id=str(feed_id),
            title=title,
            domain_l1=domain if feed_id % 5 else "Held out",
        )

    feed_df = create_df(
        spark, "posting_feed", [make_posting(feed_id) for feed_id in range(20)]
    )
    version = publish_predicted_domains(warehouse, with_global_key(feed_df))
    predictions = {
        row["global_key"]: (row["predicted_domain"], row["confidence"])
        for row in collect_rows(version.read())
    }
    assert (
        predictions["alder:0"] == predictions["alder:2"]
        and predictions["alder:5"][0] == "Finance"
    )
    assert version.notes["accuracy"] == 0


def test_model_handles_high_cardinality_noisy_labels_within_max_examples(
    spark, warehouse
):
    def make_posting(feed_id):
        title, domain = [
            ("Staff Nurse", "Healthcare"),
            (f"Junk {feed_id}", f"junk {feed_id}"),
        ][feed_id % 100 > 1]
        return make_feed_row(
            feed_id, job_id=str(feed_id), title=title, domain_l1=domain
        )

    feed_df = create_df(
        spark, "posting_feed", [make_posting(feed_id) for feed_id in range(27_000)]
    ).repartition(8)
    version = publish_predicted_domains(
        warehouse, with_global_key(feed_df), max_examples=21_000
    )
    assert 20_000 < version.read("model").select("label").distinct().count() <= 21_000
    assert version.read().dropna().count() == 27_000
    assert set(
        collect_column(
            version.read().filter("stored_domain = 'Healthcare'"), "predicted_domain"
        )
    ) == {"Healthcare"}

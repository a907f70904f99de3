"""Tests for reading CSV files and unsplittable tables. The malformed records and files are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from jobloom.cli import main
from jobloom.jobs.board import FALLBACKS_TABLE, refresh_board_master
from jobloom.plans import enrichment, ingestion
from jobloom.session import defaults
from jobloom.sources.csv_records import split_records
from jobloom.sources.master_csv import read_master_files, filter_well_formed
from jobloom.sources.tables import read_delivered_feed, read_feed, read_table
from tests.support.compare import collect_column, get_physical_plan, collect_rows
from tests.support.tables import (
    create_arrow_table,
    create_df,
    make_feed_row,
    write_tables,
)

MASTER_CSV = """global_key,scraped_at,title,note
a,2026-01-05,"Chef, ""Head""
Cook",x
cut short,2026-01-05
global_key,scraped_at,title,note
too long,2026-01-05,Clerk,x,y
b,2026-01-06,,
"""


@pytest.fixture
def master_csv(tmp_path):
    path = tmp_path / "master.csv"
    path.write_text(MASTER_CSV, encoding="utf-8-sig")
    return str(path)


def test_malformed_records_keep_raw_text_without_affecting_valid_records(
    spark, master_csv
):
    records_df = read_master_files(spark, master_csv).orderBy("record_no")
    assert collect_column(records_df, "shape") == [
        "header",
        "data",
        "malformed",
        "header",
        "malformed",
        "data",
    ]
    assert (
        collect_column(records_df.dropna(subset="record"), "record")
        == MASTER_CSV.splitlines()[3:6:2]
    )
    assert filter_well_formed(records_df).count() == 2
    assert collect_rows(
        filter_well_formed(records_df).select("title", "note", "country")
    ) == [
        {"title": 'Chef, "Head"\nCook', "note": "x", "country": None},
        {"title": None, "note": None, "country": None},
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_unclosed_quote_invalidates_only_one_record(spark, tmp_path, line_end):
    titles = {"1": '"Chef', "4": f'"Head{line_end}Cook"', "7": '"Clerk, junior"'}
    lines = [
        "global_key,title",
        *(f"{key},{titles.get(key, 'Nurse')}" for key in "0123456789"),
    ]
    (tmp_path / "master.csv").write_bytes(line_end.join(lines).encode())
    valid_df = filter_well_formed(
        read_master_files(spark, f"{tmp_path}/master.csv")
    ).select("global_key", "title")
    quoted_titles = {"4": f"Head{line_end}Cook", "7": "Clerk, junior"}
    assert dict(valid_df.collect()) == dict.fromkeys("0235689", "Nurse") | quoted_titles


def test_parallel_record_splitting_matches_sequential_parsing(spark, tmp_path):
    rng = random.Random(0)
    field_re = r'(?:"(?:[^"]|"")*"|[^,"\n]*)'
    fragments = [
        "a,b",
        '"',
        'a,"',
        '",b',
        '"x',
        "",
        'a,"b"',
        'y"',
        '""',
        'p","q',
        "z",
        '"",","',
    ]
    lines = rng.choices(fragments, k=3000)
    expected, start = [], 0
    while start < len(lines):
        ends = range(start + 1, start + 60)
        end = next(
            (
                end
                for end in ends
                if re.fullmatch(f"{field_re},{field_re}", "\n".join(lines[start:end]))
            ),
            start + 1,
        )
        expected.append((start + 1, "\n".join(lines[start:end])))
        start = end

    (tmp_path / "one.csv").write_text("\n".join(lines) + "\n")
    with defaults(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        assert spark.read.text(f"{tmp_path}/one.csv").rdd.getNumPartitions() > 30
        assert (
            sorted(map(tuple, split_records(spark, f"{tmp_path}/one.csv", 2).collect()))
            == expected
        )


def test_board_falls_back_to_last_valid_file(warehouse, tmp_path):
    def refresh(content):
        if content is not None:
            (tmp_path / "master.csv").write_text(content)
        df, is_stale = refresh_board_master(warehouse, f"{tmp_path}/master.csv")
        return sorted(collect_column(df, "global_key")), is_stale

    file_contents = [None, "", MASTER_CSV, "", "<html>Locked</html>", "global_key\nc\n"]
    empty = ([], False)
    fresh = (["a", "b"], False)
    stale = (["a", "b"], True)
    assert list(map(refresh, file_contents)) == [
        empty,
        empty,
        fresh,
        stale,
        stale,
        (["c"], False),
    ]
    assert sorted(
        collect_column(warehouse.table(FALLBACKS_TABLE).read_all(), "shown"), key=bool
    ) == [None, 1, 1]


def test_parquet_read_keeps_all_rows_and_first_duplicate_column(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "with space",
        posting_feed=[make_feed_row(1, job_url="new", domain_l1="Sales")],
    )
    stored = create_arrow_table(
        "stored_alder",
        [{"row_no": n, "job_url": str(n), "domain_l1": "HR"} for n in range(5)],
    )
    with_duplicates = stored.append_column(
        "domain_l1", pa.array(["Finance"] * 5)
    ).append_column("TITLE", pa.array(range(5)))
    pq.write_table(
        with_duplicates, f"{data_dir}/stored_alder.parquet", row_group_size=2
    )
    assert (
        collect_column(enrichment.backfill_taxonomy(spark, data_dir), "domain_l1")
        == ["HR"] * 5
    )
    assert sorted(
        collect_column(ingestion.ingest_feed_rows(spark, data_dir), "domain_l1")
    ) == ["HR"] * 5 + ["Sales"]


def test_empty_file_has_no_records(spark, tmp_path):
    (tmp_path / "master.csv").touch()
    assert (
        collect_rows(filter_well_formed(read_master_files(spark, str(tmp_path)))) == []
    )


def test_board_command_reads_csv_file(spark, master_csv, tmp_path):
    assert (
        main(
            [
                "board",
                "overview",
                "--csv",
                master_csv,
                "--pattern",
                "^chef",
                "--save",
                f"{tmp_path}/board",
            ]
        )
        == 0
    )
    assert collect_column(spark.read.parquet(f"{tmp_path}/board"), "jobs") == [1]


def test_portal_filter_prunes_feed_partitions(spark, tmp_path):
    feed_df = create_df(
        spark, "posting_feed", [make_feed_row(1, "alder"), make_feed_row(2, "cedar")]
    )
    feed_df.write.partitionBy("portal").parquet(f"{tmp_path}/posting_feed.parquet")
    for read in (read_feed, read_delivered_feed):
        cedar_df = read(spark, str(tmp_path)).filter("portal = 'cedar'")
        assert collect_column(cedar_df, "feed_id") == [
            2
        ] and "PartitionFilters: [isnotnull(portal" in get_physical_plan(cedar_df)


@pytest.mark.parametrize(("files", "is_shuffled"), [(1, True), (5, False)])
def test_only_unsplittable_tables_are_repartitioned(
    spark, tmp_path, files, is_shuffled
):
    if spark.sparkContext.defaultParallelism < 3:
        pytest.skip("too few cores for spreading to pay")
    rng = random.Random(0)
    table_dir = tmp_path / "master_records.parquet"
    table_dir.mkdir()
    for part in range(files):
        rows = [
            {"record_no": 1, "record": rng.randbytes(300).hex()}
            for _ in range(1000 // files)
        ]
        pq.write_table(
            create_arrow_table("master_records", rows),
            table_dir / f"part-{part}.parquet",
        )
    df = read_table(spark, str(tmp_path), "master_records", heavy=True)
    assert df.columns == ["record_no", "record"]
    assert ("Exchange" in get_physical_plan(df)) == is_shuffled
    assert (
        max(
            collect_column(
                df.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
                "count",
            )
        )
        < 500
    )

"""Query tests with hand-computed results, covering ties, gaps and boundary values. All data is synthetic."""

from datetime import date, timedelta

import pytest

from jobloom.plans.catalog import named_queries
from tests.support.compare import assert_same_rows
from tests.support.tables import COLUMNS, make_feed_row, utc, write_tables


def table(name, *rows):
    return [dict(zip(COLUMNS[name], row)) for row in rows]


TAXONOMY = {
    "role_terms": table(
        "role_terms",
        (1, "signal", "IT", "python", True, True, 1),
        (2, "signal", "IT", "sql", True, True, 1),
        (3, "title", "IT", "developer", False, False, 1),
        (4, "IT", "Backend", "python", False, False, 1),
        (5, "IT", "Data", "sql", False, False, 1),
        (6, "Non-IT", "HR", "hr", False, False, 1),
        (7, "Non-IT", "Sales", "sales", False, False, 1),
    ),
    "role_rules": table("role_rules", (1, "Backend", 2, None, "Python", ["python"])),
}


@pytest.fixture
def check(spark, tmp_path, request):
    """Return a helper that runs the query matching the test name on the given tables and asserts the expected rows."""

    def assert_query_result(feed, expected, **tables):
        data_dir = write_tables(tmp_path, posting_feed=feed, **tables)
        result_df = named_queries()[request.node.name.removeprefix("test_")](
            spark, data_dir
        )
        assert_same_rows(
            result_df,
            [dict(zip(result_df.columns, row, strict=True)) for row in expected],
        )

    return assert_query_result


def make_scraped_row(
    feed_id, job_url, scraped_at="2026-01-05", portal="alder", **cells
):
    return make_feed_row(
        feed_id, portal, job_url=job_url, scraped_at=scraped_at, **cells
    )


def make_stored_row(row_no, job_url=None, scraped_at=None, **cells):
    return {"row_no": row_no, "job_url": job_url, "scraped_at": scraped_at} | cells


def test_dedupe_stats(check):
    check(
        [],
        [
            ("alder", 4, 2, 2, 1, 1),
            ("birch", 2, 1, 1, 1, 0),
            ("cedar", 0, 0, 0, 0, 0),
            ("all", 6, 3, 3, 2, 1),
        ],
        stored_alder=[
            make_stored_row(1, "a", "2026-01-05"),
            make_stored_row(2, "a"),
            make_stored_row(3, "b", "2026-01-05"),
            make_stored_row(4, "N/A"),
        ],
        stored_birch=[
            make_stored_row(1, " a", "2026-01-05T01:00:00+01:00"),
            make_stored_row(2, "b", "2026-01-05 00:00:00.000001"),
        ],
    )


def test_key_overlap(check):
    check(
        [
            make_scraped_row(1, "a"),
            make_scraped_row(1, "a"),
            make_scraped_row(2, "A"),
            make_scraped_row(3, "a", portal="birch"),
        ]
        + [make_scraped_row(4, "NULL"), make_scraped_row(5, "a", portal="elm")],
        [
            ("alder", "a", "common", 2, 2),
            ("alder", "A", "new", 0, 1),
            ("birch", "a", "new", 0, 1),
            ("cedar", "n/a", "stored_only", 1, 0),
        ],
        stored_alder=[
            make_stored_row(1, "a\xa0"),
            make_stored_row(2, "a"),
            make_stored_row(3),
        ],
        stored_cedar=[make_stored_row(1, "a", job_id="n/a")],
    )


def test_cross_portal_duplicates(check):
    base_posting = {"title": "Head Chef", "company": "Oak", "location": "Bacakot"}
    feed = [
        make_scraped_row(1, "a", **base_posting),
        make_scraped_row(
            2, "b", portal="cedar", **base_posting | {"title": " head\tCHEF"}
        ),
        make_scraped_row(3, "c", None, "cedar", **base_posting),
        make_scraped_row(4, "d", portal="birch", **base_posting | {"company": "Oák"}),
        make_scraped_row(5, "e", **base_posting | {"location": "Non"}),
        make_scraped_row(6, "f", portal="birch", **base_posting | {"location": "Non"}),
    ]
    check(feed, [("head chef", "oak", "bacakot", 3, "alder,cedar", "b")])


def test_it_flags(check):
    feed = [
        make_feed_row(1, title="Python Developer", description="SQL"),
        make_feed_row(2, title="python, Python"),
        make_feed_row(3, title="pythonic nosql", industry="IT Jobs"),
        make_feed_row(4),
        make_feed_row(4),
    ]
    expected = [
        (1, "IT", "IT", "IT", True),
        (2, "IT", "Non-IT", "Non-IT", False),
        (3, "Non-IT", "Non-IT", "IT", False),
    ]
    check(feed, expected + [(4, "Non-IT", "Non-IT", "Non-IT", True)] * 2, **TAXONOMY)


def test_infer_country(check):
    check(
        [
            make_feed_row(1, location="Orl / LUNDSTAD", country="N/A"),
            make_feed_row(2, location="worldwide", country=" Elsewhere "),
            make_feed_row(3, location="Lünd"),
            make_feed_row(4),
        ],
        [
            (1, "lund", "Lundia", "Lundia"),
            (2, "orl", "Orlund", "Elsewhere"),
            (3, None, "Tavrenia", "Tavrenia"),
            (4, None, "Tavrenia", "Tavrenia"),
        ],
        place_names=table(
            "place_names",
            (3, "lund", "Other"),
            (2, "orl", "Orlund"),
            (1, "lund", "Lundia"),
        ),
    )


def test_backfill_audit(check):
    complete_row = make_stored_row(
        1,
        category_primary="IT",
        domain_l1="QA",
        domain_l2="x",
        domain_l3="NULL",
        tax_confidence=0.0,
    )
    tied_row = make_stored_row(
        2,
        title="SQL Python",
        category_primary=" IT",
        domain_l1="Data",
        domain_l2=" n/A",
    )
    columns = ("category_primary", "domain_l1", "domain_l2", "domain_l3")
    expected = {
        "alder": [(2, 1, 0, 0, 0), (2, 1, 0, 0, 1), (2, 1, 1, 0, 0), (2, 1, 1, 1, 0)],
        "birch": [(0, 0, 0, 0, 0)] * 4,
        "cedar": [(1, 1, 1, 0, 0), (1, 1, 0, 0, 1), (1, 1, 1, 1, 0), (1, 1, 1, 1, 0)],
    }
    check(
        [],
        [
            (portal, column, *counts)
            for portal, rows in expected.items()
            for column, counts in zip(columns, rows)
        ],
        stored_alder=[complete_row, tied_row],
        stored_cedar=[
            make_stored_row(1, title="HR lead", it_non_it="IT", domain_l1="hr")
        ],
        **TAXONOMY,
    )


def test_taxonomy_drift(check):
    feed = [
        make_scraped_row(1, "a", title="Sales", domain_l1="Sales"),
        make_scraped_row(2, "a", title="SQL and Python", domain_l1="Data"),
        make_scraped_row(3, "b", title="Python", domain_l1=" Data"),
        make_scraped_row(4, "c", title="Sales HR", domain_l1="-"),
    ]
    expected = [
        ("Data", "Backend", 1, 0.5, 0.56),
        ("Data", "Non-IT-Other", 1, 0.5, 0.35),
    ]
    check(feed, [*expected, ("Unknown", "HR", 1, 1.0, 0.42)], **TAXONOMY)


def test_term_usage(check):
    feed = [
        make_scraped_row(1, "a", title="Sales"),
        make_scraped_row(2, "a", title="Three Developers", skills="NoSQL"),
        make_scraped_row(
            3, "b", title=None, description="HR for three, developer of sql"
        ),
    ]
    expected_counts = [(0, 0), (1, 0), (1, 1), (0, 0), (2, 1), (2, 1), (0, 0)]
    check(
        feed,
        [
            (*list(term.values())[:4], *counts)
            for term, counts in zip(TAXONOMY["role_terms"], expected_counts)
        ],
        **TAXONOMY,
    )


def test_sparsity_trend(check):
    first_row = make_feed_row(
        1,
        landed_at=utc(2026, 1, 1, 23, 59, 59),
        title=" N/A ",
        company="N/A",
        location="\t",
        skills="x",
    )
    later_rows = [
        make_feed_row(2, landed_at=utc(2026, 1, 4), job_id="7", title="Chef"),
        make_feed_row(3, landed_at=utc(2026, 1, 4)),
    ]
    check(
        [first_row, first_row, *later_rows],
        [
            ("alder", date(2026, 1, 1), 1, 2100 / 23, 87.5, None),
            ("alder", date(2026, 1, 4), 2, 4400 / 46, 87.5, 87.5),
        ],
    )


def test_row_drop_alerts(check):
    feed = [make_feed_row(n, landed_at=utc(2026, 1, 2)) for n in range(13)] + [
        make_feed_row(20),
        make_feed_row(20),
    ]
    feed += [
        make_feed_row(30, landed_at=utc(2026, 1, 8, 23, 59, 59)),
        make_feed_row(31, "birch", landed_at=utc(2026, 1, 9)),
    ]
    rows_without_baseline = [
        ("alder", date(2026, 1, day), row_count, None, False)
        for day, row_count in enumerate([1, 13, 0, 0, 0, 0, 0], 1)
    ]
    rows_with_baseline = [
        ("alder", date(2026, 1, 8), 1, 2.0, False),
        ("alder", date(2026, 1, 9), 0, 2.0, True),
    ]
    check(
        feed,
        [
            *rows_without_baseline,
            *rows_with_baseline,
            ("birch", date(2026, 1, 9), 1, None, False),
        ],
    )


def test_trailing_ranges(check):
    latest_row = make_scraped_row(1, "a", "2026-03-31 12:00:00")
    check(
        [
            latest_row,
            latest_row,
            make_scraped_row(2, "b", "2026-03-24T13:00:00+01:00"),
            make_scraped_row(3, "c", "2026-03-24 11:59:59"),
        ]
        + [
            make_scraped_row(4, "a", "2025-12-31"),
            make_scraped_row(5, "d", "2026-04-31"),
        ],
        [
            ("7", utc(2026, 3, 24, 12), 3, 2, 2),
            ("30", utc(2026, 3, 1, 12), 4, 3, 2),
            ("90", utc(2025, 12, 31, 12), 4, 3, 2),
            ("all", None, 5, 3, 3),
        ],
    )


def test_facet_options(check):
    modes = ["remote", " Remote", "Remote", "hybrid", "NA", None]
    feed = [make_scraped_row(n, "a", work_mode=mode) for n, mode in enumerate(modes)]
    check(
        [*feed, make_scraped_row(9, "a", None, work_mode="On-site")],
        [
            ("work_mode", "hybrid", 1, 1),
            ("work_mode", "Remote", 2, 2),
            ("work_mode", "remote", 3, 1),
        ],
    )


def test_facet_options_unknown_last(check):
    other_facets = "country category_primary source employment_type work_mode position type location".split()
    check(
        [
            make_scraped_row(n, "a", company=name)
            for n, name in enumerate(
                ["ash", "Yew ", "Yew", "Non", "nan", "Unknown", None]
            )
        ],
        [
            ("company", name, n)
            for n, name in enumerate(["Non", "Yew", "ash", "Unknown"], 1)
        ]
        + [(facet, "Unknown", 1) for facet in other_facets],
    )


def test_skill_demand(check):
    feed = [
        make_scraped_row(
            1, "a", domain_l1="Data", skills="k,j,i,h,g,f,e,d,c,b,Power  BI"
        ),
        make_scraped_row(2, "b", domain_l1="Data", skills="power bi, POWER BI,,"),
        make_scraped_row(3, "c", domain_l1="Data", skills=" , "),
        make_scraped_row(4, "d", skills="Tally"),
    ]
    tied_rows = [
        ("Data", skill, 1, 0.5, rank) for rank, skill in enumerate("bcdefghij", 2)
    ]
    check(
        feed,
        [("Data", "power bi", 2, 1.0, 1), *tied_rows, ("Unknown", "tally", 1, 1.0, 1)],
    )


def test_rising_keywords(check):
    feed = [
        make_scraped_row(1, "a", "2026-01-11 23:59:59", title="Senior Chef, Chef 24"),
        make_scraped_row(2, "a", "2026-01-12", title="Chef"),
        make_scraped_row(3, "b", "2026-01-12", title="C++ chef"),
        make_scraped_row(4, "b", "2026-01-13", title="c++"),
        make_scraped_row(5, "c", "2026-01-20"),
        make_scraped_row(6, "c", "2026-01-26", title="Chef"),
    ]
    check(
        feed,
        [
            (date(2026, 1, 5), "chef", 1, 0, 1, 1),
            (date(2026, 1, 12), "c++", 1, 0, 1, 1),
            (date(2026, 1, 12), "chef", 2, 1, 1, 2),
            (date(2026, 1, 26), "chef", 1, 0, 1, 1),
        ],
    )


def test_posting_lifetimes(check):
    feed = [
        make_scraped_row(1, "a", "2026-01-20"),
        make_scraped_row(2, "a", cycle_id=2),
        make_scraped_row(2, "a", cycle_id=2),
        make_scraped_row(3, "a"),
    ]
    check(
        [
            *feed,
            make_scraped_row(4, "a", None),
            make_scraped_row(5, "b", "2026-01-13"),
            make_scraped_row(6, "c", "2026-01-12 23:59:59"),
            make_scraped_row(7, "d", None),
        ],
        [
            ("a", utc(2026, 1, 5), utc(2026, 1, 20), 3, 2, 2, 15, True),
            ("b", utc(2026, 1, 13), utc(2026, 1, 13), 1, 1, 1, 0, True),
            (
                "c",
                utc(2026, 1, 12, 23, 59, 59),
                utc(2026, 1, 12, 23, 59, 59),
                1,
                1,
                1,
                0,
                False,
            ),
        ],
    )


def test_top_employers_by_country(check):
    feed = [
        make_scraped_row(20, "x", company="Gone", country="Orlund"),
        make_scraped_row(
            21,
            "x",
            company="Yew  Ltd",
            country="Orlund",
            category_primary=" IT",
            work_mode="REMOTE",
        ),
        make_scraped_row(
            22,
            "y",
            portal="birch",
            company="yew ltd",
            country=" Orlund",
            category_primary="it",
        ),
        make_scraped_row(23, "z", company="N/A", country="Orlund"),
        *(
            make_scraped_row(n, name, company=name)
            for n, name in enumerate("kjihgfedcba")
        ),
    ]
    tied_rows = [
        ("Unknown", name, rank, 1, 0, 0, 1) for rank, name in enumerate("abcdefghij", 1)
    ]
    check(feed, [("Orlund", "yew ltd", 1, 2, 1, 1, 2), *tied_rows])


def test_open_postings_by_day(check):
    feed = [
        make_scraped_row(1, "a", "2026-01-01"),
        make_scraped_row(2, "a", "2026-01-04", domain_l1="Sales"),
        make_scraped_row(3, "a", "2026-01-04", domain_l1="HR"),
        make_scraped_row(4, "b", "2026-01-02 23:59:59", domain_l1=" HR"),
        make_scraped_row(5, "c", "2026-01-07", domain_l1="HR"),
        make_scraped_row(6, "d", "2026-01-07"),
        make_scraped_row(7, "d", None, domain_l1="HR"),
    ]
    metrics_by_day = {
        1: (1, 1, 0, 0.0),
        2: (2, 1, 1, 0.5),
        3: (1, 0, 0, 2.0),
        4: (1, 0, 1, 3.0),
        7: (1, 1, 1, 0.0),
    }
    expected_hr_rows = [
        (date(2026, 1, day), "HR", *metrics) for day, metrics in metrics_by_day.items()
    ]
    check(feed, [*expected_hr_rows, (date(2026, 1, 7), "Unknown", 1, 1, 1, 0.0)])


def test_publication_dates(check):
    expected_lags = {
        "60 minutes ago": 0,
        "61 minute ago": 1,
        "Reposted  2 Weeks ago": 14,
        "1 month ago": 30,
        " Yesterday": 1,
        "mar 3, 2026": -2,
        "2026-02-28": 1,
        "Feb 29, 2026": None,
        "1000 days ago": None,
        "reposted reposted today": None,
        None: None,
    }
    feed = [
        make_scraped_row(n, str(n), "2026-03-01 01:00:00", posted_date=raw_date)
        for n, raw_date in enumerate(expected_lags)
    ]
    scrape_date = date(2026, 3, 1)
    check(
        [
            *feed,
            make_scraped_row(20, "0", "2026-03-09", posted_date="today"),
            make_scraped_row(21, "0", None, posted_date="2020-01-01"),
        ],
        [
            (
                str(n),
                None if lag is None else scrape_date - timedelta(lag),
                scrape_date,
                lag,
            )
            for n, lag in enumerate(expected_lags.values())
        ],
    )

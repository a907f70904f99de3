"""Test queries over fetched pages against a page-by-page reference implementation on the same tables."""

from collections import Counter, defaultdict

import pytest

from jobloom.plans import crawling
from tests.support import brute_pages, brute_rows
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows

FIELD_QUERIES = {
    "labelled_fields": "alder",
    "skills_block": "alder",
    "description_terms": "birch",
    "description_skills": "birch",
    "card_facts": "cedar",
    "inline_labels": "cedar",
}


@pytest.fixture(scope="session")
def pages(data_dir):
    rows = sorted(read_rows(data_dir, "detail_pages"), key=lambda page: page["page_id"])
    return [(page, brute_pages.parse_html(page["html"])) for page in rows]


@pytest.fixture(scope="session")
def listings(data_dir):
    return [
        (listing, brute_pages.parse_html(listing["html"]))
        for listing in read_rows(data_dir, "listing_pages")
    ]


def parse_postings(data_dir, pages, portal):
    lookups = {
        name: read_rows(data_dir, name)
        for name in ("role_terms", "role_rules", "search_targets")
    }
    parsed = (
        brute_pages.posting(page, root, lookups)
        for page, root in pages
        if page["portal"] == portal
    )
    return list(filter(None, parsed))


def get_fetch_key(page):
    return page["crawl_id"], page["portal"], page["url"].strip()


@pytest.mark.parametrize("name", FIELD_QUERIES)
def test_portal_field_extraction(spark, data_dir, pages, name):
    extract_fields = getattr(brute_pages, name)
    portal = FIELD_QUERIES[name]
    expected = [
        {"page_id": page["page_id"]} | extract_fields(root)
        for page, root in pages
        if page["portal"] == portal
    ]
    assert_same_rows(getattr(crawling, name)(spark, data_dir), expected)


def test_screen_pages(spark, data_dir, pages):
    expected = [
        {
            "page_id": page["page_id"],
            "portal": page["portal"],
            "status": brute_pages.status(page, root),
        }
        for page, root in pages
    ]
    assert_same_rows(crawling.screen_pages(spark, data_dir), expected)


def test_page_headers(spark, data_dir, pages):
    expected = [
        {"page_id": page["page_id"], "portal": page["portal"]}
        | brute_pages.page_headers(page, root)
        for page, root in pages
        if page["portal"] in brute_rows.PORTAL_KEY_COLUMNS
    ]
    assert_same_rows(crawling.page_headers(spark, data_dir), expected)


def test_overview_pairs(spark, data_dir, pages):
    expected = [
        {"page_id": page["page_id"], "label": label, "value": value}
        for page, root in pages
        if page["portal"] == "birch"
        for label, value in brute_pages.overview(root).items()
    ]
    assert_same_rows(crawling.overview_pairs(spark, data_dir), expected)


@pytest.mark.parametrize("portal", brute_rows.PORTAL_KEY_COLUMNS)
def test_parse_postings(spark, data_dir, pages, portal):
    parse = getattr(crawling, f"parse_{portal}_postings")
    assert_same_rows(parse(spark, data_dir), parse_postings(data_dir, pages, portal))


def test_listing_links(spark, data_dir, listings):
    expected = [
        {
            "listing_id": listing["listing_id"],
            "link_no": link_no,
            "link_url": url,
            "link_text": text,
        }
        for listing, root in listings
        for link_no, (url, text) in enumerate(brute_pages.links(listing, root), start=1)
    ]
    assert_same_rows(crawling.listing_links(spark, data_dir), expected)


def test_collect_job_urls(spark, data_dir, listings):
    assert_same_rows(
        crawling.collect_job_urls(spark, data_dir), brute_pages.collected_urls(listings)
    )


def test_crawl_coverage(spark, data_dir, pages, listings):
    collected = {
        (row["crawl_id"], row["portal"], row["job_url"])
        for row in brute_pages.collected_urls(listings)
    }
    fetches = [
        (get_fetch_key(page), brute_pages.status(page, root)) for page, root in pages
    ]
    fetched = {key for key, _ in fetches}
    keys_by_metric = {
        "collected": collected,
        "fetched": collected & fetched,
        "usable": collected & {key for key, status in fetches if status == "ok"},
        "unlisted": fetched - collected,
        "blocked_pages": [
            key for key, status in fetches if status in ("challenge", "login")
        ],
    }
    counts = {
        metric: Counter(key[:2] for key in keys)
        for metric, keys in keys_by_metric.items()
    }
    expected = [
        {"crawl_id": crawl[0], "portal": crawl[1]}
        | {metric: counter[crawl] for metric, counter in counts.items()}
        for crawl in {get_fetch_key(page)[:2] for page, _ in [*pages, *listings]}
    ]
    assert_same_rows(crawling.crawl_coverage(spark, data_dir), expected)


def test_refetch_queue(spark, data_dir, pages, listings):
    statuses = defaultdict(list)
    for page, root in sorted(pages, key=lambda pair: pair[0]["fetched_at"]):
        statuses[get_fetch_key(page)].append(brute_pages.status(page, root))
    expected = []
    for url in brute_pages.collected_urls(listings):
        attempts = statuses[url["crawl_id"], url["portal"], url["job_url"]]
        if url["within_limit"] and "ok" not in attempts:
            url_fields = {
                name: url[name]
                for name in ("crawl_id", "portal", "job_url", "url_rank")
            }
            expected.append(
                url_fields
                | {
                    "attempts": len(attempts),
                    "last_status": attempts[-1] if attempts else None,
                }
            )
    assert_same_rows(crawling.refetch_queue(spark, data_dir), expected)


def test_ingest_crawled_pages(spark, data_dir, pages, listings):
    urls = brute_pages.collected_urls(listings)
    eligible_keys = {
        (row["crawl_id"], row["portal"], row["job_url"])
        for row in urls
        if row["within_limit"]
    }
    eligible_pages = [
        (page, root) for page, root in pages if get_fetch_key(page) in eligible_keys
    ]
    expected = []
    for portal, key_column in brute_rows.PORTAL_KEY_COLUMNS.items():
        postings = parse_postings(data_dir, eligible_pages, portal)
        page_counts = Counter(posting[key_column] for posting in postings)
        table, _ = brute_rows.upsert(
            portal, read_rows(data_dir, f"stored_{portal}"), postings
        )
        expected += [
            row | {"page_count": page_counts[key]} for key, row in table.items()
        ]
    assert_same_rows(crawling.ingest_crawled_pages(spark, data_dir), expected)

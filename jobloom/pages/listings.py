"""Build the crawl frontier, extract links from search result pages and measure crawl coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.functions.placeholders import UNKNOWN
from jobloom.functions.text import trim_to_null, trim
from jobloom.functions.urls import resolve_url, without_fragment
from jobloom.operators.columns import evaluate_once, literal_rows, union_all
from jobloom.operators.ranking import number_rows, top_per_group
from jobloom.pages.elements import as_text, read_elements
from jobloom.pages.layout import PortalLayout, SearchResult
from jobloom.pages.markup import select_all
from jobloom.pages.registry import LAYOUTS, by_layout
from jobloom.pages.screening import BLOCKED, OK
from jobloom.portals import HOME_COUNTRY
from jobloom.sources.tables import collect_lookup_rows

PAGES_PER_SEARCH = 4

# Maximum number of collected URLs to fetch per crawl and portal.
FETCH_LIMIT = 300

CRAWL_KEYS = ["crawl_id", "portal"]


def _target_country() -> Column:
    return F.coalesce(trim_to_null("country"), F.lit(UNKNOWN)).alias("country")


def target_countries(targets: DataFrame) -> dict[int, str]:
    """Return a mapping from search target ID to country."""
    return dict(
        collect_lookup_rows(targets.select("target_id", _target_country()), "target_id")
    )


def _searches(targets: DataFrame, layout: PortalLayout) -> DataFrame:
    """Return one search per target with a country code, or a single home-country search, depending on the layout."""
    if layout.searches_by_country:
        searches = targets.select(
            "target_id", _target_country(), trim_to_null("geo_id").alias("geo_id")
        ).dropna()
    else:
        home_rows = [(None, HOME_COUNTRY, None)]
        searches = literal_rows(
            targets.sparkSession,
            home_rows,
            "target_id bigint, country string, geo_id string",
        )
    return searches.withColumn("portal", F.lit(layout.name))


def build_crawl_frontier(
    targets: DataFrame, listings: DataFrame, num_pages: int = PAGES_PER_SEARCH
) -> DataFrame:
    """Return every result page of every search, with its fetch count and latest fetch time."""

    def build_search_url(layout: PortalLayout) -> Column:
        path = layout.search_path(F.col("page_no"), F.col("geo_id"), F.col("country"))
        return F.concat(F.lit(layout.portal.base_url), path)

    frontier = (
        union_all(_searches(targets, layout) for layout in LAYOUTS)
        .withColumn("page_no", F.explode(F.lit(list(range(1, num_pages + 1)))))
        .withColumn("url", by_layout(build_search_url))
    )
    target_id = F.when(
        by_layout(lambda layout: layout.searches_by_country), F.col("target_id")
    )
    join_key = F.struct("portal", target_id.alias("target"), "page_no")
    fetch_stats = listings.groupBy(join_key.alias("search_page")).agg(
        F.count("*").alias("fetches"), F.max("fetched_at").alias("last_fetched_at")
    )
    return (
        frontier.withColumn("search_page", join_key)
        .join(fetch_stats, "search_page", "left")
        .fillna({"fetches": 0})
        .select(
            "portal",
            "target_id",
            "page_no",
            "country",
            "url",
            "fetches",
            "last_fetched_at",
        )
    )


def extract_links(listings: DataFrame) -> DataFrame:
    """Extract each listing page's links in document order, as absolute URLs without fragments."""
    pages = listings.select("listing_id", "portal", trim("url").alias("url"), "html")
    return (
        read_elements(
            pages, {}, others={"links": select_all("a[href]", attribute="href")}
        )
        .select("listing_id", "url", F.posexplode("links").alias("place", "link"))
        .withColumn("href", trim(F.col("link.attribute")))
        .select(
            "listing_id",
            (F.col("place") + 1).alias("link_no"),
            without_fragment(resolve_url(F.col("url"), F.col("href"))).alias(
                "link_url"
            ),
            as_text(F.col("link.lines")).alias("link_text"),
        )
    )


def _job_links(listings: DataFrame) -> DataFrame:
    """Extract each search result's ``job_url``. A non-posting result or a page without results yields one null URL."""
    link_picks = {"links": select_all("a", attribute="href", text=False)}
    picks = {
        layout.name: {
            "results": select_all(
                layout.results,
                attribute=layout.result_attribute,
                text=False,
                inside=link_picks,
            )
        }
        for layout in LAYOUTS
    }
    results = (
        read_elements(
            listings.select(
                *CRAWL_KEYS, "listing_id", trim("url").alias("url"), "html"
            ),
            picks,
        )
        .select(
            *CRAWL_KEYS,
            "listing_id",
            "url",
            F.posexplode_outer("results").alias("place", "result")
        )
        .withColumn("attribute", trim(F.col("result.attribute")))
    )
    result = SearchResult(
        F.col("url"), F.col("attribute"), F.col("result.links.attribute")
    )
    return evaluate_once(
        results, "job_url", by_layout(lambda layout: layout.result_url(result))
    )


def _first_occurrences(listings: DataFrame) -> DataFrame:
    job_links = _job_links(listings).dropna(subset="job_url")
    first_seen = job_links.groupBy(*CRAWL_KEYS, "job_url").agg(
        F.min(F.struct("listing_id", "place")).alias("first")
    )
    return first_seen.select(*CRAWL_KEYS, "job_url", "first.*")


def collect_urls(listings: DataFrame, limit: int = FETCH_LIMIT) -> DataFrame:
    """Deduplicate posting URLs per crawl and portal, rank them by first occurrence and flag those within the limit."""
    ranked = number_rows(
        _first_occurrences(listings), CRAWL_KEYS, ["listing_id", "place"], "url_rank"
    )
    rank = F.col("url_rank")
    return ranked.select(
        *CRAWL_KEYS,
        "job_url",
        rank.cast("int"),
        "listing_id",
        (rank <= limit).alias("within_limit")
    )


def urls_to_fetch(listings: DataFrame, limit: int = FETCH_LIMIT) -> DataFrame:
    """Return the URLs that ``collect_urls`` flags as within the limit, without the cost of ranking the rest."""
    ranked = top_per_group(
        _first_occurrences(listings),
        CRAWL_KEYS,
        ["listing_id", "place"],
        limit,
        "url_rank",
    )
    return ranked.select(*CRAWL_KEYS, "job_url", "url_rank")


def urls_to_refetch(listings: DataFrame, screened_pages: DataFrame) -> DataFrame:
    """Return the ``urls_to_fetch`` that have no usable page in their crawl, with ``attempts`` and ``last_status``."""
    fetch_stats = screened_pages.groupBy(*CRAWL_KEYS, trim("url").alias("job_url")).agg(
        F.count("*").alias("attempts"),
        F.max_by("status", F.struct("fetched_at", "page_id")).alias("last_status"),
        F.bool_or(F.col("status") == OK).alias("usable"),
    )
    urls = (
        urls_to_fetch(listings)
        .join(fetch_stats, [*CRAWL_KEYS, "job_url"], "left")
        .fillna({"attempts": 0, "usable": False})
    )
    return urls.filter(~F.col("usable")).drop("usable")


def compute_crawl_coverage(listings: DataFrame, screened_pages: DataFrame) -> DataFrame:
    """Count collected, fetched and usable URLs per crawl and portal, plus unlisted fetched URLs and blocked pages."""
    status = F.col("status")
    links = _job_links(listings).select(
        *CRAWL_KEYS, "job_url", F.col("job_url").isNotNull().alias("listed")
    )
    fetches = screened_pages.select(
        *CRAWL_KEYS, trim("url").alias("job_url"), F.lit(False).alias("listed"), status
    )
    url_stats = (
        union_all([links, fetches])
        .groupBy(*CRAWL_KEYS, "job_url")
        .agg(
            F.bool_or("listed").alias("listed"),
            F.bool_or(status.isNotNull()).alias("fetched"),
            F.bool_or(status == OK).alias("usable"),
            F.count_if(status.isin(*BLOCKED)).alias("blocked"),
        )
    )
    is_listed = F.col("listed")
    return url_stats.groupBy(CRAWL_KEYS).agg(
        F.count_if(is_listed).alias("collected"),
        F.count_if(is_listed & F.col("fetched")).alias("fetched"),
        F.count_if(is_listed & F.col("usable")).alias("usable"),
        F.count_if(~is_listed & F.col("fetched")).alias("unlisted"),
        F.sum("blocked").alias("blocked_pages"),
    )

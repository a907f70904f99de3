"""Column lists and the declared schemas of the input tables."""

LABEL_COLUMNS = ("category_primary", "domain_l1", "domain_l2", "domain_l3")
TAXONOMY_COLUMNS = (*LABEL_COLUMNS, "tax_confidence")

# Job attributes extracted from the posting's page.
DETAIL_COLUMNS = (
    "title",
    "company",
    "company_link",
    "location",
    "country",
    "posted_date",
    "num_applicants",
    "work_mode",
    "employment_type",
    "position",
    "type",
    "compensation",
    "commitment",
    "skills",
)

POSTING_COLUMNS = (
    "job_id",
    *DETAIL_COLUMNS,
    *TAXONOMY_COLUMNS,
    "job_url",
    "source",
    "scraped_at",
)
MASTER_COLUMNS = (
    "global_key",
    "source",
    "job_id",
    "job_url",
    *DETAIL_COLUMNS,
    *TAXONOMY_COLUMNS,
    "scraped_at",
)
MASTER_CSV_COLUMNS = (*MASTER_COLUMNS, "master_built_at")

# Ingestion metadata for each feed row, as opposed to posting attributes.
DELIVERY_COLUMNS = ("feed_id", "cycle_id", "portal", "landed_at")

# Posting columns treated as plain text; source, tax_confidence and scraped_at have their own parsing rules.
TEXT_COLUMNS = ("job_id", *DETAIL_COLUMNS, *LABEL_COLUMNS, "job_url")

# Columns essential to a usable posting, which audits report separately.
CORE_COLUMNS = (
    "job_id",
    "title",
    "company",
    "location",
    "posted_date",
    "job_url",
    "source",
    "scraped_at",
)


def string_fields(*names: str) -> str:
    """Build a DDL field list that declares every column as a string."""
    return ", ".join(f"`{name}` string" for name in names)


SCHEMAS = {
    "posting_feed": (
        "feed_id bigint, cycle_id bigint, portal string, landed_at timestamp, "
        + string_fields(*POSTING_COLUMNS, "description", "industry")
    ),
    "master_records": "record_no bigint, record string",
    "listing_pages": (
        "listing_id bigint, crawl_id bigint, portal string, target_id bigint, page_no int, "
        "url string, fetched_at timestamp, html string"
    ),
    "detail_pages": (
        "page_id bigint, crawl_id bigint, portal string, target_id bigint, "
        "url string, final_url string, fetched_at timestamp, html string"
    ),
    "search_targets": "target_id bigint, country string, geo_id string",
    "place_names": "place_id bigint, place string, country string",
    "role_terms": (
        "term_id bigint, term_list string, domain_l1 string, term string, "
        "edge_before boolean, edge_after boolean, weight int"
    ),
    "role_rules": "rule_id bigint, domain_l1 string, tier int, parent_l2 string, label string, any_terms array<string>",
}

"""Record linkage for postings that describe the same vacancy under different global keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.functions.identity import global_key, source_name, vacancy_match_columns
from jobloom.functions.placeholders import clean
from jobloom.operators.components import connect
from jobloom.operators.salting import with_group_aggregate
from jobloom.sources.scratch import checkpoint


def find_cross_portal_duplicates(postings: DataFrame) -> DataFrame:
    """Find groups of current postings with the same title, company and location across at least two portals."""
    normalized = postings.select(
        *vacancy_match_columns(), "portal", "global_key", "scraped_at", "feed_id"
    )
    match_cols = ["title", "company", "location"]
    return (
        normalized.dropna(subset=match_cols)
        .groupBy(match_cols)
        .agg(
            F.count("*").alias("postings"),
            F.sort_array(F.collect_set("portal")).alias("portals"),
            F.max_by("global_key", F.struct("scraped_at", "feed_id")).alias(
                "newest_key"
            ),
        )
        .filter(F.size("portals") > 1)
        .withColumn("portals", F.array_join("portals", ","))
    )


def _link_key(*columns: str) -> Column:
    """Build a composite match key. If any column is null, the key is null and matches nothing."""
    return F.when(F.concat(*columns).isNotNull(), F.array(*columns))


def cluster_postings(feed: DataFrame) -> DataFrame:
    """Cluster global keys linked by the same source and job ID, or by the same title, company and location."""
    normalized = feed.select(
        global_key().alias("global_key"),
        source_name().alias("source"),
        clean("job_id").alias("job_id"),
        *vacancy_match_columns(),
    )
    link_keys = F.explode(
        F.array(
            _link_key("source", "job_id"), _link_key("title", "company", "location")
        )
    )
    memberships = checkpoint(
        normalized.select("global_key", link_keys.alias("trait")).distinct()
    )
    components = connect(memberships.dropna(), "trait", "global_key").toDF(
        "global_key", "cluster_key"
    )

    members = (
        memberships.select("global_key")
        .distinct()
        .join(components, "global_key", "left")
        .withColumn("cluster_key", F.coalesce("cluster_key", "global_key"))
    )
    members_with_size = with_group_aggregate(
        members, "cluster_key", "global_key", F.count, "cluster_size"
    )
    return members_with_size.select("global_key", "cluster_key", "cluster_size")

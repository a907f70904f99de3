"""Publication dates and daily counts of open vacancies. Inputs are dated sightings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobloom.functions.placeholders import UNKNOWN
from jobloom.functions.text import extract_group, normalize
from jobloom.functions.values import SECONDS_PER_DAY, nested_literal, utc_day

_MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()
_UNIT_SECONDS = {
    "minute": 60,
    "hour": 3600,
    "day": SECONDS_PER_DAY,
    "week": 7 * SECONDS_PER_DAY,
    "month": 30 * SECONDS_PER_DAY,
}
_YEAR = r"(?!0000)[0-9]{4}"
_ISO_DATE = rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}}\z"
_WRITTEN_DATE = rf"\A({'|'.join(_MONTHS)}) ([0-9]{{1,2}}), ({_YEAR})\z"
_AGE = rf"\A([0-9]{{1,3}}) ({'|'.join(_UNIT_SECONDS)})s? ago\z"


def _parse_posted_date(date_text: Column) -> Column:
    """Parse a normalized ``posted_date``, either an absolute date or one relative to the scrape time."""
    month, day, year = (
        extract_group(date_text, _WRITTEN_DATE, group) for group in (1, 2, 3)
    )
    ymd_text = F.concat_ws("-", year, F.array_position(F.lit(_MONTHS), month), day)
    age_seconds = (
        extract_group(date_text, _AGE).cast("long")
        * nested_literal(_UNIT_SECONDS, "map<string, long>")[
            extract_group(date_text, _AGE, 2)
        ]
    )
    return (
        F.when(
            date_text.rlike(_AGE),
            utc_day(F.timestamp_seconds(F.unix_seconds("scraped_at") - age_seconds)),
        )
        .when(date_text.rlike(_WRITTEN_DATE), ymd_text.try_cast("date"))
        .when(date_text.rlike(_ISO_DATE), date_text.try_cast("date"))
        .when(date_text == "today", F.col("day"))
        .when(date_text == "yesterday", F.date_sub("day", 1))
    )


def publication_lags(sightings: DataFrame) -> DataFrame:
    """Compute each posting's earliest reported publication date and the lag in days until it was first seen."""
    normalized_df = sightings.withColumn(
        "wording", F.regexp_replace(normalize("posted_date"), r"\Areposted ", "")
    )
    dates = normalized_df.groupBy("global_key").agg(
        F.min(_parse_posted_date(F.col("wording"))).alias("published_on"),
        F.min("day").alias("first_seen_day"),
    )
    return dates.withColumn("lag_days", F.datediff("first_seen_day", "published_on"))


def count_open_postings(sightings: DataFrame) -> DataFrame:
    """Count open, newly opened and last-seen postings per day and domain, with the mean age of open postings.

    A posting is open from its first to its last sighting and takes the domain of the latest. To avoid exploding it
    by day, it emits +1 when it opens and -1 the day after it closes; the running sums see at most one row per day.
    """
    intervals = sightings.groupBy("global_key").agg(
        F.unix_date(F.min("day")).alias("first"),
        F.unix_date(F.max("day")).alias("last"),
        F.coalesce(
            F.max_by("domain_l1", F.struct("scraped_at", "feed_id")), F.lit(UNKNOWN)
        ).alias("domain"),
    )
    events_expr = "stack(3, first, 1, 0, 1, last, 0, 1, 0, last + 1, 0, 0, -1) AS (since, opened, last_seen, change)"
    deltas = (
        intervals.selectExpr("domain", "first", events_expr)
        .withColumn("first_days", F.col("change") * F.col("first"))
        .groupBy("domain", "since")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("opened", "last_seen", "change", "first_days")
            )
        )
    )
    domain_window = Window.partitionBy("domain").orderBy("since")
    running_totals = deltas.withColumns(
        {
            "open_postings": F.sum("change").over(domain_window),
            "first_days": F.sum("first_days").over(domain_window),
            "until": F.lead("since").over(domain_window) - 1,
        }
    )
    daily_df = running_totals.filter("open_postings > 0").withColumn(
        "today", F.explode(F.sequence("since", "until"))
    )
    unix_day = F.col("today")
    open_count = F.col("open_postings")
    return daily_df.select(
        F.date_from_unix_date(unix_day).alias("day"),
        "domain",
        open_count,
        *(
            F.when(unix_day == F.col("since"), F.col(name)).otherwise(0).alias(name)
            for name in ("opened", "last_seen")
        ),
        ((unix_day * open_count - F.col("first_days")) / open_count).alias(
            "mean_age_days"
        ),
    )

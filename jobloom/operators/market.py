"""Job market aggregations. Inputs are current postings, so each posting is counted once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobloom.functions.placeholders import SERIES, clean
from jobloom.functions.text import normalize
from jobloom.operators.enrichment import with_experience, with_salary
from jobloom.operators.ranking import running_total, top_per_group
from jobloom.operators.taxonomy import IT, Taxonomy, role_text

HOME_CURRENCY = "NPR"

# Minimum years of experience for each band.
EXPERIENCE_BANDS = {"5 or more": 5, "3 to 5": 3, "1 to 3": 1, "under 1": 0}


def _share_within(*group_cols: str) -> Column:
    return F.col("postings") / F.sum("postings").over(Window.partitionBy(*group_cols))


def filter_postings_with_salary(
    postings: DataFrame, currency: str = HOME_CURRENCY
) -> DataFrame:
    """Add salary columns and keep postings with an amount and pay period in the given currency."""
    return (
        with_salary(postings)
        .filter(F.col("currency") == currency)
        .dropna(subset=["period", "salary_min"])
    )


def pay_by_domain(postings: DataFrame) -> DataFrame:
    """Compute the salary range and the mean and exact median salary midpoint per stored domain and pay period.

    The median comes from a cumulative histogram to avoid collecting a domain's values in one task. Midpoints are
    doubled in intermediate steps so they remain integers.
    """
    group_cols = ["domain", "period"]
    histogram = (
        filter_postings_with_salary(postings)
        .withColumns(
            {
                "domain": SERIES.label("domain_l1"),
                "doubled": F.col("salary_min") + F.col("salary_max"),
            }
        )
        .groupBy(*group_cols, "doubled")
        .agg(
            F.count("*").alias("ties"),
            F.min("salary_min").alias("lowest"),
            F.max("salary_max").alias("highest"),
        )
    )
    frequency = F.col("ties")
    cumulative_count = F.col("up_to")
    group_size = F.col("size")
    doubled_midpoint = F.col("doubled").cast("decimal(19,0)")
    is_median_bin = (2 * cumulative_count >= group_size) & (
        2 * (cumulative_count - frequency) <= group_size
    )
    return (
        running_total(
            histogram, group_cols, ["doubled"], frequency, "up_to", total="size"
        )
        .groupBy(group_cols)
        .agg(
            F.sum(frequency).alias("postings"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            (
                F.sum(doubled_midpoint * frequency).cast("double")
                / F.sum(frequency)
                / 2
            ).alias("mean_pay"),
            (F.avg(F.when(is_median_bin, doubled_midpoint)).cast("double") / 2).alias(
                "median_pay"
            ),
        )
    )


def experience_bands(postings: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Compute the distribution of required experience bands per domain, classified with the current rules."""
    band_exprs = (
        F.when(F.col("min_years") >= years, band)
        for band, years in EXPERIENCE_BANDS.items()
    )
    return (
        taxonomy.classify(with_experience(postings), role_text())
        .select(
            "role.category_primary",
            "role.domain_l1",
            F.coalesce(*band_exprs, F.lit("unstated")).alias("band"),
        )
        .groupBy("category_primary", "domain_l1", "band")
        .agg(F.count("*").alias("postings"))
        .withColumn("share", _share_within("category_primary", "domain_l1"))
    )


def label_drift(postings: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Cross-tabulate stored level-1 domains against those assigned by the current rules."""
    return (
        taxonomy.classify(postings, role_text())
        .groupBy(
            SERIES.label("domain_l1").alias("stored_domain"),
            F.col("role.domain_l1").alias("rule_domain"),
        )
        .agg(
            F.count("*").alias("postings"),
            F.avg("role.tax_confidence").alias("mean_confidence"),
        )
        .withColumn("share", _share_within("stored_domain"))
        .select("stored_domain", "rule_domain", "postings", "share", "mean_confidence")
    )


def top_skills(postings: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top skills per stored domain, with their share of the domain's postings that list any skill.

    A null sentinel skill is appended to each such posting. Its row ranks first in the domain and carries the
    denominator through the top-N filter, avoiding a second aggregation and a join.
    """
    skills = F.array_distinct(
        F.array_remove(F.split(normalize(clean("skills")), " ?, ?"), "")
    )
    skills_df = postings.select(
        SERIES.label("domain_l1").alias("domain"), skills.alias("skills")
    )
    skills_with_sentinel = F.when(
        F.size("skills") > 0, F.concat("skills", F.array(F.lit(None).cast("string")))
    )
    counts = (
        skills_df.select("domain", F.explode(skills_with_sentinel).alias("skill"))
        .groupBy("domain", "skill")
        .agg(F.count("*").alias("postings"))
    )
    return (
        top_per_group(
            counts,
            ["domain"],
            [F.desc("postings"), F.asc_nulls_first("skill")],
            limit + 1,
        )
        .withColumn(
            "share",
            F.col("postings") / F.max("postings").over(Window.partitionBy("domain")),
        )
        .filter(F.col("rank") > 1)
        .select(
            "domain", "skill", "postings", "share", (F.col("rank") - 1).alias("rank")
        )
    )


def top_employers(postings: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top employers per country by posting count, normalizing case and whitespace in their names."""
    employers = (
        postings.withColumns(
            {
                "country": SERIES.label("country"),
                "employer": normalize(clean("company")),
            }
        )
        .dropna(subset="employer")
        .groupBy("country", "employer")
        .agg(
            F.count("*").alias("postings"),
            F.count_if(clean("category_primary") == IT).alias("it_postings"),
            F.count_if(F.lower(clean("work_mode")) == "remote").alias(
                "remote_postings"
            ),
            F.count_distinct("portal").alias("portals"),
        )
    )
    ranked_df = top_per_group(
        employers, ["country"], [F.desc("postings"), "employer"], limit
    )
    return ranked_df.select(
        "country",
        "employer",
        "rank",
        "postings",
        "it_postings",
        "remote_postings",
        "portals",
    )

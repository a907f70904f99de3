"""Columns derived from a posting's text. All transformations are projections and require no shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from jobloom.functions.conditions import infer_work_mode, parse_experience, parse_salary
from jobloom.functions.keywords import find_place
from jobloom.functions.placeholders import clean
from jobloom.operators.columns import evaluate_once
from jobloom.operators.taxonomy import OTHER, Taxonomy, role_text
from jobloom.portals import HOME_COUNTRY
from jobloom.schema import TAXONOMY_COLUMNS

EXPERIENCE_COLUMNS = ("min_years", "max_years")
SALARY_COLUMNS = ("salary_min", "salary_max", "currency", "period")


def with_work_mode(df: DataFrame) -> DataFrame:
    """Add ``inferred_mode`` and use it to fill missing ``work_mode`` values."""
    inferred_df = df.withColumn(
        "inferred_mode", infer_work_mode("title", "description", "location")
    )
    return inferred_df.withColumn(
        "work_mode", F.coalesce(clean("work_mode"), "inferred_mode")
    )


def with_country(
    df: DataFrame, places: Sequence[Row], default: str = HOME_COUNTRY
) -> DataFrame:
    """Add ``matched_place`` and ``inferred_country``, and use the latter to fill missing ``country`` values."""
    matched_df = df.withColumn("_location", F.lower("location")).withColumn(
        "_place", find_place(F.col("_location"), places)
    )
    inferred_country = F.coalesce("_place.country", F.lit(default))
    return matched_df.withColumns(
        {
            "matched_place": F.col("_place.place"),
            "inferred_country": inferred_country,
            "country": F.coalesce(clean("country"), inferred_country),
        }
    ).drop("_location", "_place")


def with_experience(df: DataFrame) -> DataFrame:
    """Add the required years of experience parsed from ``commitment``."""
    return (
        df.withColumn("_years", parse_experience("commitment"))
        .select("*", "_years.*")
        .drop("_years")
    )


def with_salary(df: DataFrame) -> DataFrame:
    """Add the salary range, currency and pay period parsed from ``compensation``."""
    return (
        evaluate_once(df, "_pay", parse_salary("compensation"))
        .select("*", "_pay.*")
        .drop("_pay")
    )


def enrich(postings: DataFrame, taxonomy: Taxonomy, places: Sequence[Row]) -> DataFrame:
    """Reclassify postings with the current taxonomy and add work mode, country, experience and salary."""
    labelled = (
        taxonomy.classify(postings, role_text())
        .withColumns({name: F.col("role")[name] for name in TAXONOMY_COLUMNS})
        .fillna(OTHER, ["domain_l2", "domain_l3"])
        .drop("role")
    )
    return with_salary(with_experience(with_country(with_work_mode(labelled), places)))

"""Classify postings as IT or Non-IT and into three domain levels, using a keyword table and a rule table.

Both tables are small and manually maintained. They are embedded as literals in the query plan, so classification
is a projection: it needs no join or shuffle, and works the same in streaming and batch queries.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.keywords import matching_terms, standalone_terms, total_weight
from jobloom.functions.text import contains_any, normalize
from jobloom.functions.values import nested_literal
from jobloom.sources.tables import collect_lookup_rows, read_table

IT, NON_IT = "IT", "Non-IT"
SIGNALS, TITLE_WORDS = "signal", "title"
OTHER = "Other"

# Minimum total signal weight required to classify a posting as IT.
IT_THRESHOLD = 2

# Industries that classify a posting as IT regardless of its title.
IT_INDUSTRIES = ("information technology", "it jobs")

ROLE_TEXT_COLUMNS = (
    "title",
    "skills",
    "position",
    "employment_type",
    "industry",
    "description",
)

_RULES_SCHEMA = "map<string, array<struct<parent_l2 string, label string, any_terms array<string>>>>"


def role_text(**overrides: Column) -> Column:
    """Build the normalized text used for classification; keyword arguments override columns of the same name."""
    return normalize(
        F.concat_ws(" ", *(overrides.get(name, name) for name in ROLE_TEXT_COLUMNS))
    )


def _category(is_it: Column) -> Column:
    return F.when(is_it, IT).otherwise(NON_IT)


class Taxonomy:
    """Rule-based classifier built from keyword rows in ``term_id`` order and rule rows in ``rule_id`` order."""

    def __init__(self, terms: Sequence[Row], rules: Sequence[Row] = ()):
        self._terms = terms
        self._rules = rules

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, with_rules: bool = True
    ) -> "Taxonomy":
        """Load ``role_terms`` and, optionally, ``role_rules`` for domain levels 2 and 3."""
        terms = collect_lookup_rows(
            read_table(spark, data_dir, "role_terms"), "term_id"
        )
        rules = (
            collect_lookup_rows(read_table(spark, data_dir, "role_rules"), "rule_id")
            if with_rules
            else ()
        )
        return cls(terms, rules)

    def classify(self, df: DataFrame, text: Column) -> DataFrame:
        """Add ``role``: a struct of ``it_hits``, ``score`` and the five taxonomy columns.

        Rows with null text skip matching and get a null ``role``.
        """
        df = df.withColumn("_text", text)
        for name, expr in self._steps.items():
            df = df.withColumn(name, expr)
        return df.drop("_text", *(name for name in self._steps if name != "role"))

    def flag_it(self, df: DataFrame) -> DataFrame:
        """Add IT/Non-IT labels from three heuristics: ``by_keyword``, ``by_weight`` and ``by_title``."""
        df = df.withColumns(
            {
                "_text": F.lower(
                    F.array_join(F.array("title", "industry", "description"), " ", "")
                ),
                "_title": F.lower(F.coalesce("title", F.lit(""))),
            }
        ).withColumn("_signals", self._matches("_text", SIGNALS))
        has_it_title = F.size(self._matches("_title", TITLE_WORDS)) > 0
        return df.withColumns(
            {
                "by_keyword": _category(F.size("_signals") > 0),
                "by_weight": _category(total_weight(F.col("_signals")) >= IT_THRESHOLD),
                "by_title": _category(
                    contains_any(F.lower("industry"), IT_INDUSTRIES) | has_it_title
                ),
            }
        ).drop("_text", "_title", "_signals")

    def count_hits(self, postings: DataFrame) -> DataFrame:
        """Count matching ``postings`` and substring-only matches (``inside_word_only``) per matched ``term_id``."""
        title = F.lower(F.coalesce("title", F.lit("")))
        text_terms = [term for term in self._terms if term.term_list != TITLE_WORDS]

        def get_ids(matcher: Callable[[Column, Sequence[Row]], Column]) -> Column:
            return F.concat(
                matcher(role_text(), text_terms),
                matcher(title, self._listed(TITLE_WORDS)),
            ).term_id

        df = postings.select(
            get_ids(matching_terms).alias("matching"),
            get_ids(standalone_terms).alias("standalone"),
        )
        # With a plain explode, Spark would infer a filter on the array and evaluate the text search twice.
        hits = df.withColumn("term_id", F.explode_outer("matching")).dropna(
            subset="term_id"
        )
        is_substring_only = ~F.array_contains("standalone", F.col("term_id"))
        return hits.groupBy("term_id").agg(
            F.count("*").alias("postings"),
            F.count_if(is_substring_only).alias("inside_word_only"),
        )

    @cached_property
    def _steps(self) -> dict[str, Column]:
        """Column expressions that derive ``role`` from ``_text``, in dependency order."""
        it_hits, best = F.col("_it_hits"), F.col("_best")
        is_it = it_hits >= IT_THRESHOLD
        score = F.greatest(best.score, F.lit(0))
        confidence_pct = (
            F.when(is_it, 35 + 8 * it_hits + 5 * score)
            .when(F.col("_l1") == f"{NON_IT}-{OTHER}", 35)
            .otherwise(30 + 12 * score)
        )
        role = F.struct(
            it_hits.alias("it_hits"),
            score.alias("score"),
            _category(is_it).alias("category_primary"),
            F.col("_l1").alias("domain_l1"),
            F.col("_l2").alias("domain_l2"),
            self._first_rule(tier=3).alias("domain_l3"),
            (F.least(confidence_pct, F.lit(100)) / 100).alias("tax_confidence"),
        )

        def filter_matches(term_list: Column | str) -> Column:
            return F.filter("_matches", lambda match: match.term_list == term_list)

        return {
            "_matches": self._matches("_text", SIGNALS, IT, NON_IT),
            "_it_hits": total_weight(filter_matches(SIGNALS)),
            "_votes": filter_matches(_category(is_it)),
            "_best": self._best_domain(F.col("_votes"), _category(is_it)),
            "_l1": F.when(best.score > 0, best.domain).otherwise(
                F.concat(_category(is_it), F.lit(f"-{OTHER}"))
            ),
            "_l2": self._first_rule(tier=2),
            "role": F.when(F.col("_text").isNotNull(), role),
        }

    def _listed(self, *term_lists: str) -> list[Row]:
        return [term for term in self._terms if term.term_list in term_lists]

    def _matches(self, text_col: str, *term_lists: str) -> Column:
        return matching_terms(F.col(text_col), self._listed(*term_lists))

    def _best_domain(self, matches: Column, category: Column) -> Column:
        """Return the ``domain`` with the highest ``score``, breaking ties by first appearance in the term list."""
        priority = {
            name: list(dict.fromkeys(term.domain_l1 for term in self._listed(name)))
            for name in (IT, NON_IT)
        }
        domains = nested_literal(priority, "map<string, array<string>>")[category]

        def score_domain(domain: Column) -> Column:
            return F.struct(
                total_weight(
                    F.filter(matches, lambda match: match.domain_l1 == domain)
                ).alias("score"),
                (-F.array_position(domains, domain)).alias("precedence"),
                domain.alias("domain"),
            )

        return F.array_max(
            F.transform(F.array_distinct(matches.domain_l1), score_domain)
        )

    def _first_rule(self, tier: int) -> Column:
        """Return the label of the first matching rule in the given tier."""
        rules_by_l1: dict[str, list[dict]] = {}
        for rule in self._rules:
            if rule.tier == tier:
                rules_by_l1.setdefault(rule.domain_l1, []).append(rule.asDict())

        def matches_rule(rule: Column) -> Column:
            found = (F.size(rule.any_terms) == 0) | F.exists(
                rule.any_terms, lambda term: F.col("_text").contains(term)
            )
            return (
                found
                if tier == 2
                else (rule.parent_l2.isNull() | (rule.parent_l2 == F.col("_l2")))
                & found
            )

        return F.get(
            F.filter(
                nested_literal(rules_by_l1, _RULES_SCHEMA)[F.col("_l1")], matches_rule
            ),
            0,
        ).label

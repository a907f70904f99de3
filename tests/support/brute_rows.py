"""Row-by-row reference implementation of the posting transformations in plain Python."""

import math
import re
from collections import Counter
from datetime import datetime, timezone

from jobloom.schema import CORE_COLUMNS, POSTING_COLUMNS, TAXONOMY_COLUMNS
from tests.support.tables import read_rows

BASIC_PLACEHOLDERS = {
    "",
    "Non",
    "non",
    "N/A",
    "na",
    "NA",
    "-",
    "—",
    "None",
    "NONE",
    "nan",
    "<NA>",
}
PLACEHOLDERS = BASIC_PLACEHOLDERS | {"<na>", "NaN", "NULL", "null"}
PORTAL_KEY_COLUMNS = {"alder": "job_url", "birch": "job_url", "cedar": "job_id"}
UNFILLED_VALUES = {"", "non", "none", "na", "n/a", "-", "—", "<na>", "nan"}
EXTRA_COLUMNS = ("description", "industry", "it_non_it", "designation")


def normalize_whitespace(text):
    return " ".join(text.split())


def clean_text(text):
    return None if text is None or text.strip() in PLACEHOLDERS else text.strip()


def parse_timestamp(value):
    if isinstance(value, datetime) or value is None:
        return value
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?",
        value.strip(),
        re.ASCII,
    ):
        return None
    try:
        parsed = datetime.fromisoformat(value.strip())
    except ValueError:
        return None
    return (
        parsed.astimezone(timezone.utc)
        if parsed.tzinfo
        else parsed.replace(tzinfo=timezone.utc)
    )


def parse_number(value):
    try:
        return float(value) if math.isfinite(float(value)) else None
    except (TypeError, ValueError):
        return None


def get_source_name(row, portal):
    return (clean_text(row["source"]) or "").lower() or portal


def global_key(row, portal):
    source = get_source_name(row, portal)
    if clean_text(row["job_url"]) or clean_text(row["job_id"]):
        return clean_text(row["job_url"]) or f"{source}:{clean_text(row['job_id'])}"
    return (
        ":".join(
            [
                source,
                *(
                    clean_text(row[name]) or ""
                    for name in ("title", "company", "location")
                ),
            ]
        )
        .lower()
        .strip(":")
    )


def read_feed_rows(data_dir):
    """Return the feed rows in arrival order, adding the global ``key`` and parsed scrape ``time``."""
    rows = sorted(read_rows(data_dir, "posting_feed"), key=lambda row: row["feed_id"])
    return [
        row
        | {
            "key": global_key(row, row["portal"]),
            "time": parse_timestamp(row["scraped_at"]),
        }
        for row in rows
    ]


def get_latest_postings(data_dir):
    rows = sorted(
        read_feed_rows(data_dir),
        key=lambda row: row["time"].timestamp() if row["time"] else -math.inf,
    )
    return list({row["key"]: row for row in rows}.values())


def work_mode(*texts):
    text = " ".join(part or "" for part in texts).lower()
    mode_patterns = [
        ("Hybrid", "hybrid"),
        ("Remote", "remote|work from home|wfh"),
        ("On-site", "on[- ]?site"),
    ]
    return next(
        (mode for mode, pattern in mode_patterns if re.search(pattern, text)), None
    )


def classify(terms, rules, *texts):
    text = normalize_whitespace(" ".join(filter(None, texts))).lower()
    scores = Counter()
    for term in sorted(terms, key=lambda term: term["term_id"]):
        pattern = (
            r"\b" * term["edge_before"]
            + re.escape(term["term"])
            + r"\b" * term["edge_after"]
        )
        scores[term["term_list"], term["domain_l1"]] += term["weight"] * bool(
            re.search(pattern, text)
        )
    signal_score = sum(
        score for (term_list, _), score in scores.items() if term_list == "signal"
    )
    category = "IT" if signal_score >= 2 else "Non-IT"
    l1, best_score = f"{category}-Other", 0
    for (term_list, domain), score in scores.items():
        if term_list == category and score > best_score:
            l1, best_score = domain, score
    labels = {}
    for rule in sorted(rules, key=lambda rule: (rule["tier"], rule["rule_id"])):
        is_match = not rule["any_terms"] or any(
            term in text for term in rule["any_terms"]
        )
        if (
            rule["domain_l1"] == l1
            and is_match
            and (rule["tier"] == 2 or rule["parent_l2"] in (None, labels.get(2)))
        ):
            labels.setdefault(rule["tier"], rule["label"])
    confidence = (
        0.35 + 0.08 * signal_score + 0.05 * best_score
        if category == "IT"
        else 0.30 + 0.12 * best_score if best_score else 0.35
    )
    return dict(
        zip(
            TAXONOMY_COLUMNS,
            (category, l1, labels.get(2), labels.get(3), min(1.0, confidence)),
        )
    )


def upsert(portal, stored_rows, incoming_rows, columns=POSTING_COLUMNS):
    """Upsert stored rows, then incoming rows, one at a time. Return the rows by key and the stored rows without a key."""
    key_column = PORTAL_KEY_COLUMNS[portal]
    updatable_columns = columns if portal == "cedar" else TAXONOMY_COLUMNS
    rows_by_key, keyless_rows = {}, []
    for raw in [*sorted(stored_rows, key=lambda row: row["row_no"]), *incoming_rows]:
        row = {
            name: (
                None if str(raw.get(name)).strip() in BASIC_PLACEHOLDERS else raw[name]
            )
            for name in columns
        }
        row |= {
            "scraped_at": parse_timestamp(raw["scraped_at"]),
            "tax_confidence": parse_number(raw.get("tax_confidence")),
        }
        key = row[key_column] = clean_text(raw[key_column])
        if key is None:
            keyless_rows += [row] if "row_no" in raw else []
            continue
        merged = rows_by_key.setdefault(
            key,
            row
            | {"portal": portal, "portal_key": key, "inserted": "row_no" not in raw},
        )
        merged.update(
            {name: row[name] for name in updatable_columns if merged[name] is None}
        )
        merged["scraped_at"] = max(
            filter(None, (merged["scraped_at"], row["scraped_at"])), default=None
        )
    return rows_by_key, keyless_rows


def build_cycle_report(data_dir):
    feed = read_feed_rows(data_dir)
    report = []
    global_keys = set()
    for portal, key_column in PORTAL_KEY_COLUMNS.items():
        stored_rows, incoming_rows = read_rows(data_dir, f"stored_{portal}"), [
            row for row in feed if row["portal"] == portal
        ]
        rows_by_key, keyless_rows = upsert(portal, stored_rows, incoming_rows)
        rows = [*rows_by_key.values(), *keyless_rows]
        global_keys |= {global_key(row, portal) for row in rows}
        core_values = [str(row[name]) for row in rows for name in CORE_COLUMNS]
        missing_count = sum(
            value in PLACEHOLDERS or not value.strip() for value in core_values
        )
        report.append(
            {
                "dataset": portal,
                "rows_before": len(stored_rows),
                "rows_in": len(incoming_rows),
                "rows_rejected": sum(
                    clean_text(row[key_column]) is None for row in incoming_rows
                ),
                "keys_inserted": sum(row["inserted"] for row in rows_by_key.values()),
                "rows_after": len(rows),
                "rows_backfilled": sum(
                    any(
                        str(row[name]).strip().lower() in UNFILLED_VALUES
                        for name in TAXONOMY_COLUMNS
                    )
                    for row in rows
                ),
                "core_sparsity": math.floor(
                    10_000 * missing_count / len(core_values) + 0.5
                )
                / 100,
            }
        )
    master_metrics = {
        "dataset": "master",
        "rows_in": sum(row["rows_after"] for row in report),
        "rows_after": len(global_keys),
    }
    return [*report, dict.fromkeys(report[0]) | master_metrics]


def build_master(rows_by_portal, terms, rules):
    """Build the deduplicated master rows from each portal's upserted rows, which must be ordered oldest first."""

    def newest_first_key(entry):
        return (
            -entry[1]["scraped_at"].timestamp() if entry[1]["scraped_at"] else math.inf
        )

    master = {}
    for portal, raw in sorted(
        ((portal, row) for portal, rows in rows_by_portal.items() for row in rows),
        key=newest_first_key,
    ):
        if (key := global_key(raw, portal)) in master:
            continue
        row = master[key] = {
            name: raw[name] for name in (*POSTING_COLUMNS, *EXTRA_COLUMNS)
        }
        string_fields = {
            name: value for name, value in row.items() if isinstance(value, str)
        }
        row |= {
            name: None if value in PLACEHOLDERS else value.strip() or None
            for name, value in string_fields.items()
        }
        row |= {"global_key": key, "source": get_source_name(raw, portal)}
        if {str(row[name]).lower() for name in TAXONOMY_COLUMNS[:2]} & (
            UNFILLED_VALUES - {"-", "—"} | {"null"}
        ):
            text_columns = (
                "title skills position employment_type industry description".split()
            )
            row |= classify(terms, rules, *map(row.get, text_columns))
    return list(master.values())


def backfill(rows, terms, rules):
    """Backfill missing taxonomy values in place and return the number of rows updated."""
    updated_count = 0
    for row in rows:
        if missing_columns := [
            name
            for name in TAXONOMY_COLUMNS
            if str(row[name]).strip().lower() in UNFILLED_VALUES
        ]:
            fallback_columns = {"industry": "category_primary", "description": "skills"}
            extra_texts = [
                row[name if (row[name] or "").strip() else fallback]
                for name, fallback in fallback_columns.items()
            ]
            classification = classify(
                terms,
                rules,
                *map(row.get, ("title", "skills", "position", "employment_type")),
                *extra_texts,
            )
            row |= {name: classification[name] or "Other" for name in missing_columns}
            updated_count += 1
    return updated_count


def audit(rows, columns):
    column_values = {name: [str(row[name]) for row in rows] for name in columns}
    missing_counts = {
        name: sum(
            value in PLACEHOLDERS or not value.strip() for value in column_values[name]
        )
        for name in columns
    }

    def compute_sparsity(names):
        return (
            math.floor(
                10_000 * sum(map(missing_counts.get, names)) / (len(names) * len(rows))
                + 0.5
            )
            / 100
        )

    return {
        "row_count": len(rows),
        "it_rows": sum(clean_text(row["category_primary"]) == "IT" for row in rows),
        "overall_sparsity": compute_sparsity(columns),
        "core_sparsity": compute_sparsity(CORE_COLUMNS),
        "optional_sparsity": compute_sparsity(set(columns) - set(CORE_COLUMNS)),
        "sparse_columns": sum(
            10 * count > 7 * len(rows) for count in missing_counts.values()
        ),
    }


def simulate_watch_cycles(data_dir, batches):
    """Run a full cycle for each batch of feed rows and return the final master rows and all reports."""
    terms, rules = (read_rows(data_dir, name) for name in ("role_terms", "role_rules"))
    rows_by_portal = {
        portal: read_rows(data_dir, f"stored_{portal}") for portal in PORTAL_KEY_COLUMNS
    }
    reports = []
    for batch_no, batch in enumerate(batches, 1):
        insert_counts = {}
        for portal, stored_rows in rows_by_portal.items():
            stored_rows = [{"origin": (0, row["row_no"])} | row for row in stored_rows]
            incoming_rows = [
                row | {"origin": (batch_no, row["feed_id"])}
                for row in batch
                if row["portal"] == portal
            ]
            rows_by_key, keyless_rows = upsert(
                portal,
                stored_rows,
                incoming_rows,
                (*POSTING_COLUMNS, *EXTRA_COLUMNS, "origin"),
            )
            insert_counts[portal] = sum(row["inserted"] for row in rows_by_key.values())
            sorted_rows = sorted(
                [*rows_by_key.values(), *keyless_rows], key=lambda row: row["origin"]
            )
            rows_by_portal[portal] = [
                row | {"row_no": index} for index, row in enumerate(sorted_rows)
            ]
        master = build_master(rows_by_portal, terms, rules)
        for portal, rows in rows_by_portal.items():
            metrics = {
                "keys_inserted": insert_counts[portal],
                "rows_backfilled": backfill(rows, terms, rules),
            }
            columns = (
                *POSTING_COLUMNS,
                *EXTRA_COLUMNS[: 4 if portal == "cedar" else 2],
            )
            reports.append(
                {"batch": batch_no, "dataset": portal} | metrics | audit(rows, columns)
            )
        timestamped_rows = [row | {"master_built_at": batch_no} for row in master]
        metrics = dict.fromkeys(metrics) | audit(
            timestamped_rows, list(timestamped_rows[0])
        )
        reports.append({"batch": batch_no, "dataset": "master"} | metrics)
    return master, reports


def assign_clusters(memberships):
    """Map each member to its connected component, given (member, group) pairs."""
    cluster_by_member, first_member_by_group = {}, {}
    for member, group in memberships:
        member_cluster = cluster_by_member.setdefault(member, {member})
        group_cluster = cluster_by_member[
            first_member_by_group.setdefault(group, member)
        ]
        if member_cluster is not group_cluster:
            group_cluster |= member_cluster
            cluster_by_member.update(dict.fromkeys(member_cluster, group_cluster))
    return cluster_by_member

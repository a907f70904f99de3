"""Reference implementation of the page extraction rules, built on the standard library's HTML parser."""

import re
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit

from jobloom.schema import POSTING_COLUMNS
from tests.support.brute_rows import classify, normalize_whitespace, work_mode

BASE_URLS = {
    "alder": "https://alder.example",
    "birch": "https://www.birch.example",
    "cedar": "https://www.cedar.example",
}


class Node:
    def __init__(self, tag=None, attributes=(), parent=None):
        self.tag = tag
        self.attributes = dict(attributes)
        self.parent = parent
        self.children = []

    def __bool__(self):
        return self.tag is not None

    def descendants(self):
        for child in self.children:
            if isinstance(child, Node):
                yield child
                yield from child.descendants()

    def ancestors(self):
        return [self.parent, *self.parent.ancestors()] if self.parent else []

    def matches(self, selector):
        *ancestor_selectors, node_selector = selector.split()
        tag, prefix, qualifier = re.fullmatch(
            r"(\w*)([.#\[]?)(.*?)\]?", node_selector
        ).groups()
        name, _, value = qualifier.replace("'", "").partition("=")
        matches_by_prefix = {
            "": True,
            ".": qualifier in self.attributes.get("class", "").split(),
            "#": qualifier == self.attributes.get("id"),
            "[": (
                value in self.attributes.get(name[:-1], "")
                if "*" in name
                else value == self.attributes.get(name)
            ),
        }
        ancestor_matches = not ancestor_selectors or any(
            node.matches(ancestor_selectors[0]) for node in self.ancestors()
        )
        return tag in ("", self.tag) and matches_by_prefix[prefix] and ancestor_matches

    def all(self, selector):
        tag = re.match(r"\w*", selector.split()[-1])[0]
        return [
            node
            for node in self.descendants()
            if tag in ("", node.tag) and node.matches(selector)
        ]

    def first(self, selector):
        return next(iter(self.all(selector)), Node())

    def content(self):
        inner_text = "".join(
            child if isinstance(child, str) else child.content()
            for child in self.children
        )
        if self.tag in ("script", "style"):
            return ""
        return (
            inner_text
            if self.tag in ("a", "b", "i", "em", "span", "strong")
            else f"\0{inner_text}\0"
        )

    @property
    def lines(self):
        return [
            normalize_whitespace(line)
            for line in self.content().split("\0")
            if line.strip()
        ]

    @property
    def text(self):
        return " ".join(self.lines) or None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Node()

    def handle_starttag(self, tag, attrs):
        node = Node(tag, [(name, value or "") for name, value in attrs], self.current)
        self.current.children.append(node)
        if tag not in ("br", "meta", "input", "img"):
            self.current = node

    def handle_endtag(self, tag):
        open_node = next(
            (
                node
                for node in (self.current, *self.current.ancestors())
                if node.tag == tag
            ),
            None,
        )
        if open_node:
            self.current = open_node.parent
        else:
            self.current.children.append("\0")

    def handle_data(self, data):
        self.current.children.append(data)


def parse_html(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def found(pattern, text, flags=re.IGNORECASE):
    match = re.search(pattern, text or "", flags)
    return " ".join(match.groups()) if match else None


def first_non_empty(values):
    return next(filter(None, values), None)


def resolve_url(base_url, href):
    # Unlike RFC 3986, urljoin does not remove dot segments from protocol-relative URLs (//host/path).
    if protocol_relative := re.fullmatch(r"(//[^/?#]*)(/.*)", href):
        base_url = urljoin(base_url, protocol_relative[1])
        href = protocol_relative[2]
    return href if re.match(r"[a-zA-Z]+:", href) else urljoin(base_url, href)


def status(page, root):
    if not (page["html"] or "").strip():
        return "empty"
    if found("(attention required|cloudflare)", root.first("title").text):
        return "challenge"
    if found("(verify you are human)", root.first("body").text):
        return "challenge"
    has_login_form = any(
        map(root.first, ["input#username", "input#password", "button[type=submit]"])
    )
    if page["portal"] == "cedar" and (
        has_login_form or found("(authwall|/login|checkpoint)", page["final_url"])
    ):
        return "login"
    required_selector = {"alder": "h1", "cedar": "div.job-pane"}.get(page["portal"])
    return (
        "incomplete"
        if required_selector and not root.first(required_selector)
        else "ok"
    )


def page_headers(page, root):
    url = page["url"].strip().rstrip("/")
    if page["portal"] == "alder":
        job_id, title_selectors, company_selectors = (
            url.rpartition("/")[2],
            ["h1"],
            ["a[href*='/employer/']"],
        )
        link_selectors = company_selectors
    elif page["portal"] == "birch":
        job_id, title_selectors = found(r"-(\d+)$", urlsplit(url).path.rstrip("/")), [
            "h1.job-title",
            "h1",
        ]
        company_selectors, link_selectors = [".company-title", "h3.job-company a"], [
            "h3.job-company a",
            "a[href*='employer/']",
        ]
    else:
        job_id, title_selectors = found(r"/jobs/view/(\d+)", url), ["h1 a"]
        link_selectors = company_selectors = ["div.org a", "a[href*='/company/']"]
    href = (first_non_empty(map(root.first, link_selectors)) or Node()).attributes.get(
        "href"
    )
    return {
        "job_id": job_id,
        "title": first_non_empty(
            root.first(selector).text for selector in title_selectors
        ),
        "company": first_non_empty(
            root.first(selector).text for selector in company_selectors
        ),
        "company_link": (
            None
            if href is None
            else resolve_url(BASE_URLS[page["portal"]], href.strip())
        ),
    }


def labelled_fields(root):
    body = "\n".join(root.first("body").lines)
    location_candidates = [
        root.first(".job-header span").text,
        root.first("span.muted").text,
    ]
    location_candidates += [
        found(rf"\b{label}\s*(.+)", body)
        for label in (r"Job Location\s*:", r"Location\s*:", "Job Location")
    ]
    posted_date = found(
        r"Published on:\s*([A-Za-z]{3,})\s+(\d{1,2},)\s+(\d{4})", body, flags=0
    )

    def find_matching_option(options):
        return first_non_empty(
            option for option in options.split(", ") if found(rf"\b({option})\b", body)
        )

    return {
        "location": first_non_empty(location_candidates),
        "posted_date": posted_date,
        "employment_type": find_matching_option(
            "Full Time, Part Time, Contract, Internship, Freelance"
        ),
        "position": find_matching_option(
            "Entry Level, Mid Level, Senior Level, Top Level"
        ),
        "compensation": found(r"Offered Salary\s*:\s*(.+)", body),
        "commitment": found(r"Experience\s*:\s*(.+)", body),
    }


def skills_block(root):
    body = "\n".join(root.first("body").lines)
    heading = re.search("skills required", body, re.IGNORECASE)
    lines = body[heading.start() :][:800].split("\n")[1:-1] if heading else []
    candidates = [
        line
        for line in dict.fromkeys(lines)
        if re.fullmatch(r"[A-Za-z0-9 +#./-]{2,40}", line)
    ]
    skills = [
        line
        for line in candidates
        if line.lower() not in ("skills required", "apply now", "job description")
    ][:30]
    return {"skills": ", ".join(skills) or None, "skill_count": len(skills)}


def overview(root):
    fields = {}
    for row in root.all("div.overview tr"):
        cells = row.all("td")
        if len(cells) >= 2 and cells[0].text:
            label = cells[0].text.lower()
            structured_value = None
            if label in ("category", "position type", "education"):
                structured_value = ", ".join(
                    tag.text for tag in cells[1].all("span.tag") if tag.text
                )
            elif label == "city":
                structured_value = cells[1].first("[itemprop=addressLocality]").text
            fields[label] = structured_value or cells[1].text
    return fields


def description(root):
    candidates = map(
        root.first, ["#job-body", ".employer-text", "[itemprop=description]"]
    )
    return next((node.lines for node in candidates if len(node.text or "") > 30), [])


def description_terms(root):
    text = "\n".join(description(root))
    overview_fields = overview(root)
    applicant_count = found(r"\b(\d{1,6})\s+applicants?\b", text)
    overview_commitments = map(
        overview_fields.get,
        ["contract duration", "duration", "working hours", "work hours", "shift"],
    )
    patterns = [
        r"\bduration\s*[:-]\s*(.+)",
        r"\bfor\s+(\d+)\s*(months?|years?)\b",
        r"\bwork(?:ing)? hours?\s*[:-]\s*(.+)",
    ]
    return {
        "num_applicants": applicant_count and f"{applicant_count} applicants",
        "commitment": first_non_empty(
            [*overview_commitments, *(found(pattern, text) for pattern in patterns)]
        ),
    }


def description_skills(root):
    lines = description(root)
    text = "\n".join(lines)
    heading = re.search(r"(?i)(skills?|competencies)\s*[:-]", text) or re.search(
        r"(?im)(skills?|competencies)$", text
    )
    section_end_pattern = "how to apply|application|apply|click here|(job )?responsibilities|qualification|requirements|overview"
    section_skills = []
    for index, line in enumerate(text[heading.end() :].split("\n") if heading else []):
        if index and re.match(section_end_pattern, line.lower()):
            break
        section_skills += [
            item.strip().replace("–", "-")
            for item in line.split("•")
            if len(item.strip()) > 2
        ]
    unique_skill_lines = {}
    for line in lines:
        if 3 <= len(line) <= 90 and found(
            "(skill|ms office|excel|python|seo|communication|presentation)", line
        ):
            unique_skill_lines.setdefault(line.lower(), line)
    skills_by_method = {
        "heading": section_skills[:20],
        "lines": list(unique_skill_lines.values())[:15],
        "overview": list(
            filter(None, map(overview(root).get, ["education", "category"]))
        ),
    }
    method = first_non_empty(
        name for name, skills in skills_by_method.items() if skills
    )
    return {"skills": method and ", ".join(skills_by_method[method]), "method": method}


def card_facts(root):
    parts = [
        part.strip()
        for part in (root.first("div.facts").text or "").split("·")
        if part.strip()
    ]
    badges = [
        (badge.text or "").lower().replace("onsite", "on-site")
        for badge in root.all("div.prefs strong")
    ]

    def find_last_badge(*canonical_names):
        return first_non_empty(
            name
            for badge in reversed(badges)
            for name in canonical_names
            if name.lower() == badge
        )

    return {
        "location": first_non_empty(parts),
        "posted_date": first_non_empty(
            part for part in parts[:0:-1] if found("(ago|today|yesterday)", part)
        ),
        "num_applicants": first_non_empty(
            part for part in parts[:0:-1] if "applicant" in part.lower()
        ),
        "work_mode": find_last_badge("Remote", "Hybrid", "On-site"),
        "employment_type": find_last_badge(
            "Full-time", "Part-Time", "Contract", "Internship", "Temporary"
        ),
    }


def inline_labels(root):
    text = root.first("div.about").text or ""
    label_matches = list(
        re.finditer(
            r"(?i)(position|type|compensation|location|commitment)\s*:\s*", text
        )
    )
    fields = {}
    for label in ("position", "type", "compensation", "commitment"):
        start = next(
            (match.end() for match in label_matches if match[1].lower() == label),
            len(text),
        )
        end = next(
            (match.start() for match in label_matches if match.start() > start),
            len(text),
        )
        fields[label] = text[start:end].strip() or None
    heading = root.first("h3.skills-head")
    nodes = list(root.descendants())
    remaining_nodes = nodes[nodes.index(heading) :] if heading else []
    paragraph = first_non_empty(
        node
        for node in remaining_nodes
        if node.tag == "p" and heading not in node.ancestors()
    )
    return fields | {"skills": paragraph and paragraph.text}


def posting(page, root, lookups):
    """Extract a posting from a detail page, or return None if the page is unusable."""
    row = (
        dict.fromkeys(POSTING_COLUMNS)
        | page_headers(page, root)
        | {"page_id": page["page_id"]}
    )
    row.update(
        country="Tavrenia",
        source=page["portal"],
        job_url=page["url"].strip(),
        scraped_at=page["fetched_at"],
    )
    if status(page, root) != "ok" or (page["portal"] == "cedar" and not row["job_id"]):
        return None
    industry = None
    if page["portal"] == "alder":
        text = root.first("body").text
        row.update(
            labelled_fields(root),
            skills=skills_block(root)["skills"],
            work_mode=work_mode(text),
        )
    elif page["portal"] == "birch":
        text = " ".join(description(root))
        overview_fields = overview(root)
        labels_by_column = {
            "location": "city",
            "position": "position level",
            "compensation": "salary",
        }
        labels_by_column |= dict.fromkeys(["employment_type", "type"], "position type")
        row.update(
            {
                name: overview_fields.get(label)
                for name, label in labels_by_column.items()
            },
            **description_terms(root),
        )
        row.update(
            skills=description_skills(root)["skills"],
            work_mode=work_mode(text, row["location"]),
        )
        meta_date = root.first("meta[itemprop=datePosted]").attributes.get(
            "content", ""
        )
        row["posted_date"], industry = normalize_whitespace(
            meta_date
        ) or overview_fields.get("posted date"), overview_fields.get("category")
    else:
        row.update(
            card_facts(root),
            **inline_labels(root),
            job_url=f"{BASE_URLS['cedar']}/jobs/view/{row['job_id']}/",
        )
        country_by_target = {
            target["target_id"]: target["country"]
            for target in lookups["search_targets"]
        }
        row["country"] = (
            country_by_target.get(page["target_id"]) or ""
        ).strip() or "Unknown"
        text = root.first("div.about").text or row["skills"]
    classifier_inputs = [
        row["title"],
        row["skills"],
        row["position"],
        row["employment_type"],
        industry,
        text,
    ]
    row |= classify(lookups["role_terms"], lookups["role_rules"], *classifier_inputs)
    null_placeholder = "Non" if page["portal"] == "birch" else None
    return {
        name: null_placeholder if value is None else value
        for name, value in row.items()
    }


def links(listing, root):
    anchors = [anchor for anchor in root.all("a") if "href" in anchor.attributes]
    return [
        (
            resolve_url(listing["url"], a.attributes["href"].strip()).partition("#")[0],
            a.text,
        )
        for a in anchors
    ]


def extract_job_urls(listing, root):
    if listing["portal"] == "alder":
        hrefs = [
            anchor.attributes.get("href", "").rstrip() for anchor in root.all("h3 a")
        ]
        return [
            BASE_URLS["alder"] + h
            for h in hrefs
            if h[:1] == "/" and "/employer/" not in h and "/search" not in h
        ]
    if listing["portal"] == "birch":
        return [
            url
            for url, _ in links(listing, root)
            if found(r"^(https://(?:www\.)?birch\.example/.+-\d+)$", url)
        ]
    urls = []
    for card in root.all("div.job-card") if listing["portal"] == "cedar" else []:
        linked_job_ids = (
            found(r"/jobs/view/(\d+)", anchor.attributes.get("href"))
            for anchor in card.all("a")
        )
        if job_id := found(
            r"^\s*(\d+)\s*$", card.attributes.get("data-job-id")
        ) or first_non_empty(linked_job_ids):
            urls.append(f"{BASE_URLS['cedar']}/jobs/view/{job_id}/")
    return urls


def collected_urls(listings):
    crawls = {}
    for listing, root in sorted(listings, key=lambda pair: pair[0]["listing_id"]):
        seen = crawls.setdefault((listing["crawl_id"], listing["portal"]), {})
        for url in extract_job_urls(listing, root):
            rank_fields = {
                "url_rank": len(seen) + 1,
                "listing_id": listing["listing_id"],
                "within_limit": len(seen) < 300,
            }
            seen.setdefault(
                url,
                {
                    "crawl_id": listing["crawl_id"],
                    "portal": listing["portal"],
                    "job_url": url,
                }
                | rank_fields,
            )
    return [row for seen in crawls.values() for row in seen.values()]

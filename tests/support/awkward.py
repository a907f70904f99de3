"""Small input tables covering edge cases. All data, including the malformed records and pages, is synthetic."""

import csv
import io
import random
import re
from datetime import timedelta

from jobloom.schema import MASTER_CSV_COLUMNS
from tests.support.tables import COLUMNS, utc

MISSING_VALUES = [
    None,
    None,
    "",
    " ",
    " \t",
    " N/A ",
    "n/a",
    "none",
    "Non ",
    " null",
    "Unknown",
]
MISSING_VALUES += "Non non N/A na NA - — None NONE nan <NA> <na> NaN NULL null".split()
PADDING = ["", "", "", "", " ", "\t", "\r\n", " ", "  ", "　", "\u0085"]

SAMPLE_VALUES = {
    "title": [
        "Senior Python Engineer",
        "senior  python\tengineer",
        "C++ Developer",
        "c++17 developer, C#9",
        "Data Engineer / DevOps (WFH)",
        "Sr. Node.js node.js dev 2026",
        'The "Three" HR, Clerk',
        "Çai ASP.NET SOC analyst",
        "𝐀ai go-getter 🚀",
        "Café chef: on site",
        ":",
    ],
    "company": [
        "Oak & Sons",
        "OAK  & sons",
        "Écluse",
        "écluse",
        "ｚeta",
        "🚀 Labs",
        "Line\nBreak, \\Ltd\\",
        ":x:",
    ],
    "location": [
        "Bacakot",
        "bacakot",
        "Ward 5, North Kessary",
        "KESSARY",
        "Côte Varenne (hybrid)",
        "तारा बजार",
    ],
    "country": [
        "Tavrenia",
        "tavrenia",
        "Orlund",
        "Côte Varenne",
        *(f"Land {n}" for n in range(9)),
    ],
    "work_mode": ["Remote", "Remote", "remote", "Hybrid", "On-site"],
    "employment_type": [
        "Full-time",
        "Full Time",
        "Full  Time",
        "Contract",
        "Internship",
    ],
    "compensation": [
        "NPR 25,000 - 30,000 per month",
        "Rs. 40000 monthly",
        "rs 41,,001 a MONTH",
        "रु ५०,००० per annum",
        "8 hours a day",
        "50.5k",
        "Negotiable, NPR 9 per day",
        "Rs 999999999999999999 a year, ref 1234567890123456789",
        "NPR per month",
    ],
    "commitment": [
        "2 - 5 years",
        "5-2 Years",
        "2–5 years",
        "0.5 + year",
        "More than 4 years",
        "more than 3 years, 1+ year leading",
        "1.2.3 years",
        "6 months",
        "3 years or No Experience",
    ],
    "skills": [
        "Python, Django, python",
        " SQL ,, Spring Boot ,",
        ",",
        "a,b,c,d,e,f,g,h,i,j,k,l",
        "Audit, Tax",
    ],
    "category_primary": ["IT", "IT", "it", "Non-IT"],
    "domain_l1": ["Backend", "Backend", "backend", "Finance", "HR"],
    "domain_l2": ["Python", "Java", ".NET", "Audit", "python"],
    "domain_l3": ["Django", "Spring", "Other"],
    "tax_confidence": [
        "0.35",
        "1",
        ".5",
        "-2.",
        "1e-1",
        "Infinity",
        "1e999",
        "0.5d",
        "high",
    ],
    "source": ["alder", "Alder", "birch", "cedar", "CEDAR", "partner  site"],
    "description": [
        "We use docker and\nkubernetes.\n\nYou may work from home.",
        "Payroll and audit for three branches.",
        "machine\nlearning with PyTorch",
        "filler " * 3000 + "remote spring microservice",
    ],
    "industry": ["Information Technology", "IT Jobs", "Hospitality"],
}
INVALID_TIMESTAMPS = [
    "2026-02-30",
    "2026-01-05T25:00:00",
    "2026-01-05T10:00",
    "2026-01-05T10:00:00.1234567",
    "2026-1-5",
    "NaT",
]
PORTALS = ["alder", "birch", "cedar", "cedar", "elm"]

TERMS = [
    ("signal", "IT", "information technology", False, False, 2),
    ("signal", "IT", "machine learning", False, False, 2),
    ("signal", "IT", "microservice", False, False, 2),
    ("signal", "IT", "chef", False, False, 0),
    *(
        ("signal", "IT", word, True, True, 1)
        for word in "ai python engineer developer docker sql node".split()
    ),
    *(("signal", "IT", word, True, True, 2) for word in ["c++", "c#", "go"]),
    ("signal", "IT", ".net", False, True, 2),
    *(("title", "IT", word, False, False, 1) for word in ["ai", "engineer", "data"]),
    ("IT", "Security", "soc", True, True, 2),
    ("IT", "DevOps", "never seen", False, False, 1),
    *(
        ("IT", "Backend", word, False, False, 1)
        for word in ["django", "spring", ".net", "node"]
    ),
    *(("IT", "DevOps", word, False, False, 1) for word in ["docker", "devops"]),
    ("IT", "AI", "pytorch", False, False, -1),
    *(
        ("Non-IT", "Finance", word, False, False, 1)
        for word in ["audit", "payroll", "tax"]
    ),
    *(("Non-IT", "HR", word, False, False, 1) for word in ["hr", "payroll"]),
    ("Non-IT", "Hospitality", "café", False, False, 9),
]
RULES = [
    ("Backend", 2, None, "Python", ["python"]),
    ("Backend", 2, None, ".NET", [".net", "c#"]),
    ("Backend", 3, "Python", "Django", ["django"]),
    ("Backend", 3, None, "Spring", ["spring"]),
    ("Finance", 2, "ignored", "Audit", ["audit"]),
    ("Finance", 2, None, "Accounting", []),
]
PLACES = [
    ("north kessary", "North Kessary"),
    ("bacakot", "Tavrenia"),
    ("côte", "Côte Varenne"),
    ("kessary", "Kessary"),
]
TARGETS = [
    (" Côte & Osk*~ ", "7 "),
    (None, "8"),
    ("Pellam", " "),
    ("", "9"),
    ("Orlund", None),
]

SHARED_MARKUP = [
    "<!-- <h1>Old</h1><div class='job-pane'> -->",
    '<script type="x">var page = "<h1>Loading</h1> verify you are human";</script>',
    "<style>h1>a{color:red}</style>",
    "<p>1 < 2 &amp;&nbsp;3 &gt; 2, &#233;t&eacute;</p>",
    "<p>You may work <i>from</i><br/>home.</p>",
    "</section>",
]
DETAIL_MARKUP = {
    "alder": [
        "<H1 title='a > b'>Python <b>Eng</b>ineer\n II</H1>",
        "<h1><img src=x.png></h1>",
        '<div class="card job-header"><div><span></span></div><span>Late</span></div>',
        "<div class=job-header><span>Ward&nbsp;2</span></div>",
        "<span class='tiny muted'>Hinnamere</span>",
        '<a href=" ../employer/./oak/?a=1&amp;b=2#top ">Oak &amp; Sons</a>',
        '<a href="https://x.example/employer/../y"></a>',
        "<div>Job Location</div><div>:</div><div>Bacakot</div>",
        "<p>Relocation: paid</p><p>LOCATION : Orlund</p>",
        "<h3>Job location</h3><p>Drohinwick</p>",
        "<p>Published on: soon</p><p>Published on:</p><p>January 5,  2026</p>",
        "<p>Work experience:2 years</p><p><strong>Offered Salary</strong> : Rs 5</p>",
        "<p>Full</p><p>Time, contractor, freelance or PART TIME; mid level</p>",
        "<h3>SKILLS required</h3><ul><li>C++</li><li>C</li><li>SQL</li><li>sql</li><li>SQL</li><li>Café</li></ul>",
        "<p>Apply now</p><p>Skills Required</p>"
        + "".join(f"<li>Skill no. {n}</li>" for n in range(35)),
        "<p>🚀 skills required</p>"
        + "".join(f"<p>🚀 {n}</p><p>{'long ' * 7}{n}</p>" for n in range(25)),
    ],
    "birch": [
        "<h1 class='job-title x'> </h1>",
        "<h1>Audit Clerk</h1>",
        '<span class="company-title">Écluse</span>',
        '<h3 class="job-company"><a>No link</a></h3>',
        '<h3 class="job-company"><b><a href="employer/9">Nine</a></b></h3>',
        '<meta content=" 2026-01-10\n09:00 " itemprop="datePosted">',
        "<meta itemprop=datePosted content=''>",
        '<div class="overview"><table><tr><td>Alone</td></tr><tr><td> </td><td>x</td></tr>'
        '<tr><td>CATEGORY</td><td><span class="tag">IT Jobs</span> | <span class="tag"></span>'
        '<span class="tag">R&amp;D</span></td></tr><tr><td>Shift</td><td>Night</td><td>extra</td></tr>'
        '<tr><td>City</td><td><i itemprop="addressLocality">Remote Bay</i> (map)</td></tr></table></div>',
        '<div class="overview"><table><tr><td>Position  Type</td><td><span class="tag"></span>Contract</td></tr>'
        "<tr><td>shift</td><td></td></tr><tr><td>Posted<br>Date</td><td>Today</td></tr>"
        "<tr><td>Education</td><td>Diploma</td></tr></table></div>",
        '<div id="job-body">Too short to be a description.</div>',
        '<div id="job-body"><div>1234567 applicants, 12</div><div>Applicants so far. Hired FOR 6months.</div>'
        "<p>Key Skills - SQL • Go • A–Z filing</p><p>Excel</p><p>How to apply</p><p>Write to us</p></div>",
        '<div class="employer-text"><p>Good communication</p><p>GOOD COMMUNICATION</p><p>Work hours -</p><p>9 to 5</p>'
        + "".join(f"<p>Excel level {n}</p>" for n in range(17))
        + "</div>",
        '<p itemprop="description">Contract duration: a year<br>Competencies<br>'
        + "<br>".join(f"item {n}" for n in range(22))
        + "</p>",
        '<p itemprop="description">Nothing follows the heading.<br>Skills:<br>Requirements<br>none</p>',
    ],
    "cedar": [
        '<div class="open job-pane"><h1><a href="#">Data  Engineer</a> <span>New</span></h1></div>',
        '<div class="job-pane"></div>',
        '<div class="org"><a href="//cdn.example/a/../b"></a></div>',
        '<a href="/company/oak/">Oak</a>',
        '<div class="facts">Chicago &middot; · 2 days AGO · Today · 3 applicants · Over 9 Applicants ·</div>',
        '<div class="facts"> · </div>',
        '<div class="prefs"><strong>ONSITE</strong><strong>$5/hr</strong><strong>part-time</strong></div>',
        '<div class="prefs"><strong>remote work</strong><strong> Hybrid </strong><strong></strong></div>',
        '<div class="about"><p>Position: Dev Prototype : Full</p><p>Location: here COMMITMENT:</p></div>',
        '<div class="about">Compensation: Type: python developer</div>',
        '<div class="about"></div>',
        '<h3 class="skills-head">Skills<p>inside</p></h3><div><p>Docker, SQL</p></div>',
    ],
}
BLOCKER_MARKUP = [
    "<p>Verify <b>you</b><br>are HUMAN</p>",
    "<input id=password>",
    '<button type="submit">Go</button>',
]
LISTING_MARKUP = [
    '<h3><a href="/clerk-{n}/">Clerk</a><a href="/employer/{n}/">Oak</a></h3>',
    "<h3><span><a href='/chef-{n}'>Chef <b>{n}</b></a></span></h3>",
    '<h3><a href="/search?x={n}"></a><a name="top">No link</a></h3>',
    '<h3><a href=" /padded-{n}"></a><a href="/trailing-{n} "></a></h3>',
    '<a href="../a/./b/../dev-{n}#apply">Dev</a>',
    '<a href=" HTTPS://Birch.example/x-{n} ">X</a><a href="//birch.example/-{n}">Y</a>',
    '<a href="">Self</a><a href="#top">Top</a><a href="?page={n}">Next</a><a href="mailto:a@b.example#x">Mail</a>',
    '<div class="job-card" data-job-id=" {n} "><a href="/jobs/view/9/">Job</a></div>',
    '<div data-job-id="promo" class="a job-card"><a href="/ad"></a><p><a href="/jobs/view/{n}?x">Job</a></p></div>',
    '<div class="job-card"></div><a href="/jobs/view/77{n}/">Outside</a>',
]
PAGE_URLS = {
    "alder": [
        "https://alder.example/clerk-{n}/",
        " https://alder.example/chef-{n}\n",
        "https://alder.example/{n}//",
    ],
    "birch": [
        "https://www.birch.example/a/dev-{n}",
        "https://www.birch.example/x-{n}/?ref=a-1",
        "https://b.example/-x",
    ],
    "cedar": ["https://www.cedar.example/jobs/view/{n}/"] * 3
    + ["https://www.cedar.example/jobs/{n}"],
    "elm": ["https://elm.example/{n}"],
}


def _generate_timestamp(rng: random.Random) -> str:
    if rng.random() < 0.1:
        return rng.choice(INVALID_TIMESTAMPS)
    day = (
        utc(2025, 11, 1)
        + timedelta(days=rng.choice([0, 1, 2, 9, 40, 70, 71, 93, 99, 100]))
    ).date()
    time_suffixes = [
        "",
        "T00:00:00",
        " 05:45:00+05:45",
        "T23:59:59.999999Z",
        "T22:30:00.5-03:00",
        "T12:00:00",
    ]
    return f"{day}{rng.choice(time_suffixes)}"


def _add_noise(
    rng: random.Random, value: str, missing_rate: float = 0.25
) -> str | None:
    return (
        rng.choice(MISSING_VALUES)
        if rng.random() < missing_rate
        else rng.choice(PADDING) + value + rng.choice(PADDING)
    )


def _generate_posting(rng: random.Random, portal: str) -> dict:
    """Generate a noisy posting row. About a third of rows refer to posting 0, simulating key skew."""
    job_id = 0 if rng.random() < 1 / 3 else rng.randrange(60)
    fields = {
        name: rng.choice(SAMPLE_VALUES.get(name, ["x", "y  z"]))
        for name in COLUMNS["posting_feed"][4:]
    }
    fields |= {
        "job_id": str(job_id),
        "job_url": f"https://{rng.choice([portal] * 9 + ['alder'])}.example/clerk-{job_id}/",
        "scraped_at": _generate_timestamp(rng),
        "it_non_it": fields["category_primary"],
        "designation": "Clerk",
    }
    return {name: _add_noise(rng, value) for name, value in fields.items()}


def _generate_feed_rows(rng: random.Random) -> list[dict]:
    rows = []
    for index in range(500):
        portal = rng.choice(PORTALS)
        ingestion_metadata = {
            "feed_id": (index - 20) ** 5,
            "cycle_id": index // 40 - rng.choice([0, 0, 0, 5]),
            "portal": portal,
            "landed_at": utc(2025, 11, 25)
            + timedelta(hours=index * 4 + 200 * (index // 200)),
        }
        rows += [_generate_posting(rng, portal) | ingestion_metadata] * rng.choice(
            [1] * 9 + [3]
        )
    rng.shuffle(rows)
    return rows


def _generate_stored_rows(rng: random.Random, portal: str) -> list[dict]:
    rows = [_generate_posting(rng, portal) for _ in range(50)]
    if portal == "alder":
        rows = [
            row
            | {
                "tax_confidence": rng.choice(
                    [None, 0.35, 1e-5, float("nan"), float("inf")]
                )
            }
            for row in rows
        ]
    return [
        row | {"row_no": row_no}
        for row, row_no in zip(rows + rows[:5], rng.sample(range(-50, 9000), 55))
    ]


def _generate_csv_record(rng: random.Random) -> str | None:
    row = _generate_posting(rng, "alder")
    row |= {
        "global_key": row["job_url"],
        "master_built_at": _add_noise(rng, _generate_timestamp(rng)),
    }
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    writer.writerow(row[name] for name in MASTER_CSV_COLUMNS)
    record = buffer.getvalue().removesuffix("\r\n")
    malformed_records = [
        None,
        "",
        ",".join(MASTER_CSV_COLUMNS),
        '"global_key",x',
        record[:60],
        record + ",x",
        "," * 24 + '"open',
    ]
    return rng.choice(malformed_records + ["," * 24]) if rng.random() < 0.1 else record


def _generate_html(rng: random.Random, fragments: list[str]) -> str | None:
    title = rng.choice(["Jobs"] * 20 + ["Attention <!-- x -->Required!"])
    page = f"<!DOCTYPE html><html><head><title>{title}</title></head><body>{''.join(fragments)}</body></html>"
    if rng.random() < 0.1:
        return page[
            : rng.choice(
                [tag.end() for tag in re.finditer(r"</(?:p|a|td|title)>", page)]
            )
        ]
    return rng.choice([page] * 30 + [None, "", "  \n"])


def _generate_fetch_metadata(rng: random.Random) -> dict:
    return {
        "crawl_id": rng.randrange(3),
        "portal": rng.choice(["alder", "birch", "cedar"] * 4 + ["elm"]),
        "target_id": rng.choice([None, 0, 1, 2, 99]),
        "fetched_at": utc(2026, 1, rng.randrange(1, 4)),
    }


def _generate_detail_page(rng: random.Random, page_id: int) -> dict:
    page = _generate_fetch_metadata(rng)
    fragment_pool = SHARED_MARKUP + DETAIL_MARKUP.get(page["portal"], [])
    fragments = rng.sample(fragment_pool, len(fragment_pool) // 2) + rng.sample(
        BLOCKER_MARKUP, rng.random() < 0.15
    )
    url = rng.choice(PAGE_URLS[page["portal"]]).format(n=rng.randrange(12))
    final_url = rng.choice([url] * 9 + [None, "https://x.example/AuthWall"])
    return page | {
        "page_id": page_id,
        "url": url,
        "final_url": final_url,
        "html": _generate_html(rng, fragments),
    }


def _generate_listing_page(rng: random.Random, listing_id: int) -> dict:
    """Generate a listing page. Every tenth page has enough links to exceed the per-crawl fetch limit."""
    num_fragments, num_job_ids = (1500, 2000) if listing_id % 10 == 0 else (10, 12)
    links = [
        rng.choice(LISTING_MARKUP).format(n=rng.randrange(num_job_ids))
        for _ in range(num_fragments)
    ]
    url = rng.choice(
        [
            "https://www.birch.example/jobs?page=1",
            "https://www.birch.example",
            "https://x.example/a/b/#c",
        ]
    )
    page = {"listing_id": listing_id, "page_no": rng.randrange(6), "url": url}
    page["html"] = _generate_html(rng, SHARED_MARKUP + links)
    return _generate_fetch_metadata(rng) | page


def _make_rows_with_ids(table_name: str, rows: list[tuple]) -> list[dict]:
    return [
        dict(zip(COLUMNS[table_name], (row_id, *row)))
        for row_id, row in reversed(list(enumerate(rows)))
    ]


def build_lookup_tables() -> dict[str, list[dict]]:
    """Build the four lookup tables with rows in descending ID order."""
    rows_by_table = {
        "role_terms": TERMS,
        "role_rules": RULES,
        "place_names": PLACES,
        "search_targets": TARGETS,
    }
    return {
        name: _make_rows_with_ids(name, rows) for name, rows in rows_by_table.items()
    }


def tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all input tables, keyed by table name."""
    rng = random.Random(seed)
    return build_lookup_tables() | {
        "posting_feed": _generate_feed_rows(rng),
        **{
            f"stored_{portal}": _generate_stored_rows(rng, portal)
            for portal in ("alder", "birch", "cedar")
        },
        "master_records": [
            {"record_no": record_no, "record": _generate_csv_record(rng)}
            for record_no in range(400)
        ],
        "detail_pages": [_generate_detail_page(rng, page_id) for page_id in range(400)],
        "listing_pages": [
            _generate_listing_page(rng, listing_id) for listing_id in range(1, 61)
        ],
    }

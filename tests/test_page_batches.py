"""Tests that Python workers hold few pages in memory regardless of partition size. All pages are synthetic."""

import gc
import sys

import pytest
from pyspark import AccumulatorParam

from jobloom.pages.elements import first_text, read_elements
from jobloom.pages.markup import select_all, first
from jobloom.plans.catalog import named_queries
from tests.support.tables import create_df, utc, write_tables

PAGE = "<h1>Cook</h1><p>Soup</p><!--" + "x" * 100_000 + "-->"


@pytest.mark.parametrize(
    ("name", "portal"),
    [
        ("parse_birch_postings", "birch"),
        ("parse_alder_postings", "alder"),
        ("description_skills", "birch"),
    ],
)
def test_arrow_input_batch_size_is_bounded(spark, tmp_path, monkeypatch, name, portal):
    class MaxAccumulatorParam(AccumulatorParam):
        zero, addInPlace = staticmethod(int), staticmethod(max)

    max_batch_bytes = spark.sparkContext.accumulator(0, MaxAccumulatorParam())
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow

    def track_batch_bytes(batches):
        for batch in batches:
            max_batch_bytes.add(batch.nbytes)
            yield batch

    def patched_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(track_batch_bytes(batches)), schema
        )

    monkeypatch.setattr(df_class, "mapInArrow", patched_map_in_arrow)
    page = {"portal": portal, "url": "/7", "fetched_at": utc(2026, 1, 1), "html": PAGE}
    pages = [page | {"page_id": page_id} for page_id in range(150)]
    data_dir = write_tables(
        tmp_path, detail_pages=pages, role_terms=[], role_rules=[], search_targets=[]
    )
    named_queries()[name](spark.newSession(), data_dir).collect()
    assert len(PAGE) < max_batch_bytes.value < 3 << 20


@pytest.fixture
def large_batches(spark):
    """Return a session explicitly configured to use large Arrow batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "64m")
    return session


@pytest.mark.parametrize(
    ("name", "portal"),
    [
        ("parse_alder_postings", "alder"),
        ("description_skills", "birch"),
    ],
)
def test_large_batch_is_parsed_in_small_chunks(
    large_batches, tmp_path, monkeypatch, name, portal
):
    class MaxAccumulatorParam(AccumulatorParam):
        zero, addInPlace = staticmethod(int), staticmethod(max)

    max_batch_rows = large_batches.sparkContext.accumulator(0, MaxAccumulatorParam())
    df_class = type(large_batches.range(0))
    map_in_arrow = df_class.mapInArrow

    def track_batch_rows(parsed_batches):
        for batch in parsed_batches:
            max_batch_rows.add(batch.num_rows)
            yield batch

    def patched_map_in_arrow(df, func, schema):
        return map_in_arrow(df, lambda batches: track_batch_rows(func(batches)), schema)

    monkeypatch.setattr(df_class, "mapInArrow", patched_map_in_arrow)
    page = {"portal": portal, "fetched_at": utc(2026, 1, 1), "html": PAGE}
    pages = [
        page | {"page_id": page_id, "url": f"/{page_id}"} for page_id in range(150)
    ]
    data_dir = write_tables(tmp_path, detail_pages=pages)
    assert len(named_queries()[name](large_batches, data_dir).collect()) == len(pages)
    assert 0 < max_batch_rows.value * len(PAGE) < 2 << 20


def test_large_batch_preserves_page_content_and_row_alignment(large_batches):
    titles = {
        page_id: f"{page_id}" + "x" * size
        for page_id, size in enumerate([3_000_000, 0, 400_000, 700_000] * 3)
    }
    titles |= dict.fromkeys([*range(100, 5_000), 5])
    pages = [
        {"page_id": page_id, "html": title and f"<h1>{title}</h1>"}
        for page_id, title in titles.items()
    ]
    parsed_df = read_elements(
        create_df(large_batches, "detail_pages", pages).coalesce(1),
        {},
        others={"title": first("h1")},
    )
    assert parsed_df.select("page_id", first_text("title")).collect() == list(
        titles.items()
    )


@pytest.mark.parametrize(("name", "portal"), [("description_skills", "birch")])
def test_workers_parse_pages_without_heavy_imports(
    spark, tmp_path, monkeypatch, name, portal
):
    class SetAccumulatorParam(AccumulatorParam):
        zero, addInPlace = staticmethod(set), staticmethod(set.union)

    loaded_modules = spark.sparkContext.accumulator(set(), SetAccumulatorParam())
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow

    def track_loaded_modules(parsed_batches):
        yield from parsed_batches
        loaded_modules.add(
            sys.modules.keys() & {"pandas", "pyarrow", "pyarrow.compute"}
        )

    def patched_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: track_loaded_modules(func(batches)), schema
        )

    monkeypatch.setattr(df_class, "mapInArrow", patched_map_in_arrow)
    # Changing the environment makes Spark start new workers, which excludes modules imported by other tests.
    monkeypatch.setitem(spark.sparkContext.environment, "WORKERS_FOR", name)
    page = {
        "page_id": 1,
        "portal": portal,
        "url": "/7",
        "fetched_at": utc(2026, 1, 1),
        "html": PAGE,
    }
    assert (
        len(
            named_queries()[name](
                spark, write_tables(tmp_path, detail_pages=[page])
            ).collect()
        )
        == 1
    )
    assert loaded_modules.value == {"pyarrow"}


def test_parsed_elements_are_released_between_batches(spark, tmp_path, monkeypatch):
    batch_count = spark.sparkContext.accumulator(0)
    live_elements = spark.sparkContext.accumulator(0)
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow

    def track_live_elements(parsed_batches):
        for batch in parsed_batches:
            batch_count.add(1)
            live_elements.add(
                sum(
                    type(obj) is dict and {"cells", "lines"} <= obj.keys()
                    for obj in gc.get_objects()
                )
            )
            yield batch

    def patched_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: track_live_elements(func(batches)), schema
        )

    monkeypatch.setattr(df_class, "mapInArrow", patched_map_in_arrow)
    html = (
        '<div class="overview"><table><tr><td>Education</td><td>Diploma</td></tr></table></div>'
        + PAGE
    )
    pages = [
        {"page_id": page_id, "portal": "birch", "html": html} for page_id in range(30)
    ]
    skills_df = named_queries()["description_skills"](
        spark, write_tables(tmp_path, detail_pages=pages)
    )
    assert sorted(skills_df.collect()) == [
        (page_id, "Diploma", "overview") for page_id in range(30)
    ]
    assert batch_count.value > 1
    assert live_elements.value == 0


def test_nested_elements_preserve_null_empty_and_non_ascii_text(spark):
    items = '<li><a href="/é">කෝකියා 🍲</a><a href=""></a><a>Cook</a></li><li></li>'
    sources = [None, items * 5, "", "<p>Soup</p>", items]
    pages_df = create_df(
        spark,
        "detail_pages",
        [{"page_id": page_id, "html": html} for page_id, html in enumerate(sources)],
    )
    selectors = {
        "items": select_all(
            "li", text=False, inside={"links": select_all("a", attribute="href")}
        ),
        "title": first("h1"),
    }
    links = [("කෝකියා 🍲", "/é"), (None, ""), ("Cook", None)]
    expected = [(None, None, links), (None, None, [])]
    parsed_df = read_elements(pages_df.coalesce(1), {}, others=selectors).select(
        "page_id", "items", "title"
    )
    assert parsed_df.collect() == [
        (0, [], []),
        (1, expected * 5, []),
        (2, [], []),
        (3, [], []),
        (4, expected, []),
    ]

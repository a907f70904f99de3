"""Tests for HTML element selection. The malformed markup is synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobloom.pages.markup import select_all, first, pick_elements


def take(html: str, selector, field: str = "lines") -> list:
    return [
        element[field]
        for element in pick_elements(html.encode(), {"found": selector})["found"]
    ]


def test_lines_break_at_block_tags_only():
    html = "<div> A<b>B</b>\n c<br>d&nbsp; &amp;<!-- x --> e<p></p><script>'</div>'</script></div>tail"
    assert take(html, first("div")) == ["AB c\nd & e"]


def test_element_closes_at_matching_end_tag():
    assert take("<div class='a b'><div>one</div>two</div>three", first("div.b")) == [
        "one\ntwo"
    ]


def test_unclosed_elements_close_at_parent_end_next_sibling_or_eof():
    assert take("<ul><li>a<li><span>b</ul><li>c", select_all("li")) == ["a", "b", "c"]


@pytest.mark.parametrize(
    "attributes",
    ['id="x>y" HREF="/a?b&amp;c&copy=1"', "href=/a?b&amp;c&copy=1 href=/second"],
)
def test_attributes_are_parsed_regardless_of_order_and_quoting(attributes):
    assert take(
        f"<A {attributes}>x</A>", select_all("a[href]", attribute="href"), "attribute"
    ) == ["/a?b&c&copy=1"]


@pytest.mark.parametrize(
    ("test", "texts"),
    [("", "123"), ("='/x'", "1"), ("^='/x'", "12"), ("*='/x'", "123")],
)
def test_attribute_selectors_match_decoded_untrimmed_values(test, texts):
    html = "<a href='&#47;x'>1</a><a href='/xy'>2</a><a href=' /x'>3</a><a title='/x'>4</a>"
    assert take(html, select_all(f"a[href{test}]")) == list(texts)


def test_first_returns_first_match_per_selector():
    assert take(
        "<h1>b</h1><h1 class=t> </h1><h1 class=t>c</h1>", first("h1.t", "h2", "h1")
    ) == [None, "b"]


def test_descendants_of_nested_ancestors_are_matched_once():
    assert take("<a>0</a><h3><h3><a>1</a></h3><a>2</a></h3>", select_all("h3 a")) == [
        "1",
        "2",
    ]


def test_after_skips_descendants_of_reference_element():
    selector = first("p", after="h3")
    assert take("<p>0</p><h3><p>1</p></h3><div><p>2</p></div>", selector) == ["2"]
    assert take("<p>0</p><p>", selector) == []


def test_nested_selectors_are_scoped_to_parent_element():
    rows = take(
        "<tr><td>a<td>b<tr><tr><td>c",
        select_all("tr", inside={"cells": select_all("td")}),
        "cells",
    )
    assert [[cell["lines"] for cell in cells] for cells in rows] == [
        ["a", "b"],
        [],
        ["c"],
    ]


def test_body_is_implied_when_tag_is_missing():
    assert take("<head><title>t</title></head><p>text", first("body")) == ["text"]
    assert take("just text", first("body")) == ["just text"]


def test_malformed_pages_do_not_raise():
    assert pick_elements(b"<p>\xff</p>", {"p": first("p")})["p"][0]["lines"] == "�"
    assert pick_elements(b"<p>&#" + b"9" * 5000 + b";</p>", {"p": first("p")}) == {}


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <p <a <head <body <script <!-- --> = ' \" / &# ; x id".split()
            + [" "]
        )
    )
)
def test_arbitrary_markup_does_not_raise(fragments):
    pick_elements(
        "".join(fragments).encode(),
        {"body": first("body", "#x"), "links": select_all("p a", attribute="id")},
    )

"""Tests that the HTML scanner matches a full DOM parse, including on malformed markup."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerlens.functions import markup
from tests import brute_pages
from tests.tables import offer_card

# Synthetic HTML fragments, concatenated in arbitrary order with no guarantee of valid nesting.
HTML_FRAGMENTS = [
    '<div class="OfferCardMin_OfferCardWrapper__a">',
    "<LI CLASS='x OfferCardMin&#95;OfferCardWrapper'>",
    '<div class="offercardmin_offercardwrapper">',
    '<div title="OfferCardMin_OfferCardWrapper">',
    '<div data-testid="product-card">',
    "<li DATA-TESTID = product-card >",
    '<div class="Hero"/>',
    '<p class="a swiper">',
    '<p class="swiper-x">',
    "<div class=gallery>",
    "<div>",
    "</div>",
    "</LI >",
    "</p>",
    "<h1>",
    "</H1>",
    '<a href="/a?b&amp;c>d">',
    "<a href>",
    "<a name=x>",
    "</a>",
    '<img alt="A &amp; B" src="1.png">',
    "<IMG SRC=2.png />",
    "<img alt=''>",
    "</img>",
    "<br>",
    "<!-- <h1>x</h1> -->",
    "<script>if (a<b) '</div><h1>'</script>",
    "<STYLE>p{}</STYLE>",
    "<div class=OfferCardMin_OfferCardWrapper data-u=/a/b/>",
    "<li data-testid=product-card data-u=/>",
    "<div class=OfferCardMin_OfferCardWrapper hidden/>",
    "<a href=/a?b='c/>",
    "<svg><style/></svg>",
    '<script src="a.js" />',
    "<script src=/js/><h1></script>",
    "<!-- a --!>",
    "<!-->",
    "<!DOCTYPE html>",
    "R$&nbsp;1,00 ",
    " 1 < 2 ",
    "é&#x1F600; ",
]


def product_facts(html):
    return markup.product_facts(markup.HtmlPage(html, markup.TagCache()))


def listing_facts(html):
    return markup.listing_facts(markup.HtmlPage(html, markup.TagCache()))


@settings(max_examples=600, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join))
def test_scanner_matches_reference_parser(html):
    assert product_facts(html) == brute_pages.extract_product_fields(html)
    assert listing_facts(html)["hrefs"] == brute_pages.extract_card_hrefs(html)


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("<>/!-=\"' &#;ah1img", max_size=60))
def test_fuzzed_input_does_not_raise(fuzz_text):
    product_facts(f"<h1>{fuzz_text}{offer_card(fuzz_text, fuzz_text)}")
    listing_facts(f'<p data-testid="product-card"><a href={fuzz_text}')


def test_truncated_tag_is_ignored():
    html = offer_card("A", "R$ 1,00") + '<div class="OfferCardMin_OfferCardWrapper'
    assert product_facts(html)["cards"] == [("R$ 1,00", "A")]


@pytest.mark.parametrize("comment", ["<!-->", "<!--->", "<!---->", "<!-- a --!>"])
def test_comment_termination_follows_html_spec(comment):
    assert product_facts(f"{comment}<h1>Title</h1><!-- later -->")["heading"] == "Title"


def test_character_reference_ignores_leading_zeros():
    assert product_facts("<h1>&#" + "0" * 5000 + "233;</h1>")["heading"] == "é"


def test_oversized_character_reference_does_not_raise():
    assert product_facts("<h1>a&#" + "9" * 5000 + ";b</h1>")["heading"].startswith("a")


@pytest.mark.parametrize(
    "piece",
    [
        "<a ",
        "<a b='",
        "<!--",
        "<script>",
        "<style></style ",
        "<b></i>",
        "<a b= ",
        "<p class=Hero>",
    ],
)
def test_malformed_markup_is_scanned_in_linear_time(piece):
    start_time = time.perf_counter()
    product_facts(piece * 100_000)
    assert time.perf_counter() - start_time < 5

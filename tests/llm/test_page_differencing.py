"""Test main-text extraction. All sites and pages are synthetic."""

import random
from functools import cache

import pyarrow as pa
import pytest

from studymart.llm.page_differencing import (
    TemplateDetector,
    find_lcs_indexes,
    extract_main_text,
)
from studymart.llm.texts import TextBatch
from tests.llm.support import collect_and_verify, documents, add_colliding_columns


def extract_texts(spark, rows, detector=TemplateDetector()):
    pages = documents(spark, rows, url=pa.string()).toDF("page_id", "html", "url")
    results = collect_and_verify(
        extract_main_text(add_colliding_columns(pages, "text"), detector), rows, "html"
    )
    assert all(row["n_chars"] == len(row["text"]) for row in results)
    return [row["text"] for row in results]


def make_non_semantic_page(section, story):
    return f"<div>Home</div><div>More on {section}</div><div>{story}</div><div>Imprint</div>"


@pytest.mark.parametrize("seed", range(40))
def test_alignment_is_longest_common_subsequence(seed):
    rng = random.Random(seed)
    left, right = (rng.choices("abcde", k=rng.randrange(25)) for _ in range(2))

    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        diagonal = lcs_length(i + 1, j + 1) + (left[i] == right[j])
        return max(lcs_length(i + 1, j), lcs_length(i, j + 1), diagonal)

    indexes = find_lcs_indexes(left, right)
    remaining = iter(right)
    assert indexes == sorted(set(indexes)) and all(
        left[index] in remaining for index in indexes
    )
    assert len(indexes) == lcs_length(0, 0)


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        (
            "<title>T</title><P>a  <b>b</b>c\n&amp;&#233;<br>d<p>e",
            ["a bc &é", "d", "e"],
        ),
        (
            '<script>x="</p><p>no"</script><style>p{}</style><!-- <p>no -->1 < 2',
            ["1 < 2"],
        ),
        ('<p title="a>b">kept</p></div></span><script>never closed', ["kept"]),
        (
            "<nav><ul><li>a<li>b</nav><div class='top-ad'>c</div><p class=shadow>d",
            ["d"],
        ),
        (
            "<header>a</header>b<article><header><h1>c</h1></header>d<footer>e</footer>",
            ["c", "d"],
        ),
        ("<main>a<section id=comments><article>b</article></section></main>", ["a"]),
        (
            "<div class=has-sidebar>a<form>b<button>c</button></form><p hidden>d</p>e",
            ["a", "e"],
        ),
        ("<div>" * 50_000 + "deep" + "</i>" * 50_000, ["deep"]),
    ],
    ids=range(8),
)
def test_parses_html_leniently(html, lines):
    [actual] = TemplateDetector().lines(TextBatch.of([html.encode()])).to_pylist()
    assert [line["text"] for line in actual] == lines


def test_differencing_removes_section_templates_without_markup_hints(spark):
    sections = ["news"] * 200 + ["sport"] * 100
    rows = [
        (
            n,
            make_non_semantic_page(section, f"Story {n}"),
            f"https://site.example/{section}/{n}",
        )
        for n, section in enumerate(sections)
    ]
    actual = extract_texts(spark, rows, TemplateDetector(heed_markup=False))
    assert actual == [f"Story {n}" for n in range(300)]


def test_preserves_text_for_duplicates_single_page_sites_and_edge_cases(spark):
    full_text = "Home More on x Alone Imprint"
    long_page_lines = [f"line {n}" for n in range(20_000)]
    cases = [
        *(
            (make_non_semantic_page("x", "Same"), f"http://a.example/{path}", "Same")
            for path in ("1", "1", "copy")
        ),
        (make_non_semantic_page("x", "Other"), "https://A.example/2#top", "Other"),
        (make_non_semantic_page("x", "Alone"), "https://b.example/1", full_text),
        (make_non_semantic_page("x", "Alone"), None, full_text),
        (make_non_semantic_page("x", "Alone"), "no address", full_text),
        (None, "https://c.example/1", ""),
        ("", None, ""),
        ("<p>".join(long_page_lines), "https://c.example/2", " ".join(long_page_lines)),
    ]
    for n in range(6):
        story = f"A story of its own, number {n}." + " Quoted." * (n < 2)
        html = f"<article><p>{story.replace('. ', '.<p>')}<p>Subscribe!</article>"
        cases.append((html, f"https://d.example/{n}", story))
    rows = [(n // 2 or None, html, url) for n, (html, url, _) in enumerate(cases)]
    assert extract_texts(spark, rows) == [text for *_, text in cases]


def test_empty_input_returns_no_texts(spark):
    assert extract_texts(spark, []) == []

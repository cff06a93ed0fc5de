"""Extract the main text of web pages by comparing each with its neighbours on the same site.

Pages with similar URLs use the same template. Their lines are aligned by longest common subsequence
(LCS), and shared lines are treated as boilerplate. Only line hashes are shuffled for the comparison,
partitioned into short runs in URL order, so a host of any size is spread over many tasks.

Adverts, comments and teasers vary between pages, so the comparison cannot detect them. Markup that
identifies them, or identifies the article, is also used where available.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from os.path import commonprefix
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    explode,
    floor,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    sequence,
    transform,
    xxhash64,
)

from studymart.llm.html_lines import Zone, extract_visible_lines
from studymart.llm.tables import Workspace, digest, stored, with_lookup, with_positions
from studymart.llm.texts import TextBatch
from studymart.llm.workers import apply_to_texts, unique_column_name

_LINES_SCHEMA = "array<struct<text:string,is_article:boolean>>"
_LINES_ARROW_TYPE = pa.list_(pa.struct({"text": pa.string(), "is_article": pa.bool_()}))
_URL_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
_URL_NOISE_PATTERN = r"[?&](?:utm_\w+|ref|fbclid|gclid)=[^&]*|/(?=\?|$)"
_PAGES_PER_RUN = 128

Page = dict[str, Any]


def _lcs_prefix_lengths(
    rows: Sequence[Hashable], columns: Sequence[Hashable]
) -> list[int]:
    """Compute the LCS length of ``rows`` with each prefix of ``columns``, using bit vectors."""
    match_masks: defaultdict[Hashable, int] = defaultdict(int)
    for index, item in enumerate(columns):
        match_masks[item] |= 1 << index
    state = full_mask = (1 << len(columns)) - 1
    for item in rows:
        matched = state & match_masks[item]
        state = ((state + matched) | (state - matched)) & full_mask
    return list(
        accumulate((bit == "0" for bit in f"{state:0{len(columns)}b}"[::-1]), initial=0)
    )


def find_lcs_indexes(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[int]:
    """Return the indexes in ``left`` of an LCS with ``right`` (Hirschberg, 1975)."""
    common = set(left) & set(right)
    positions = [index for index, item in enumerate(left) if item in common]
    left, right = [left[index] for index in positions], [
        item for item in right if item in common
    ]
    remaining = iter(right)
    if all(item in remaining for item in left):
        return positions
    mid = len(left) // 2
    forward = _lcs_prefix_lengths(left[:mid], right)
    backward = _lcs_prefix_lengths(left[: mid - 1 : -1], right[::-1])
    split = max(range(len(right) + 1), key=lambda n: forward[n] + backward[-1 - n])
    first = find_lcs_indexes(left[:mid], right[:split])
    second = find_lcs_indexes(left[mid:], right[split:])
    return [positions[index] for index in first] + [
        positions[mid + index] for index in second
    ]


@dataclass(frozen=True)
class TemplateDetector:
    """Flags a line for removal if at least half of the ``n_partners`` nearest pages share it.

    A paragraph in a marked-up article is removed only if a full set of ``n_partners`` pages all
    share it. If ``heed_markup`` is false, all visible lines are treated equally and only the page
    comparison is used.
    """

    n_partners: int = 4
    heed_markup: bool = True

    def __post_init__(self) -> None:
        if not 1 <= self.n_partners <= _PAGES_PER_RUN // 4:
            raise ValueError(f"n_partners must lie in 1..{_PAGES_PER_RUN // 4}")

    @property
    def reach(self) -> int:
        """The number of pages to search on each side, allowing for duplicate neighbours."""
        return 2 * self.n_partners

    def lines(self, pages: TextBatch) -> pa.ListArray:
        return pa.array([self._lines(html) for html in pages], _LINES_ARROW_TYPE)

    def _lines(self, html: bytes) -> list[tuple[str, bool]]:
        lines = extract_visible_lines(html.decode(errors="replace"))
        if not self.heed_markup:
            return [(line.text, False) for line in lines]
        best_zone = max([Zone.PAGE, *(line.zone for line in lines)])
        return [
            (text, is_prose and zone > Zone.PAGE)
            for text, zone, is_prose in lines
            if zone == best_zone
        ]

    def is_template(self, page: Page, neighbours: Sequence[Page]) -> list[bool]:
        """Return a template flag per line of ``page``; ``neighbours`` must be nearest first."""
        address = page["address"]
        article_sizes = page["article_sizes"]
        candidates = [
            n
            for n in neighbours
            if n["host"] == page["host"] and n["address"] != address
        ]
        votes, n_compared = Counter(), 0
        for candidate in sorted(
            candidates, key=lambda n: -len(commonprefix([address, n["address"]]))
        ):
            shared = find_lcs_indexes(page["hashes"], candidate["hashes"])
            is_same_article = 2 * sum(article_sizes[i] for i in shared) > sum(
                article_sizes
            )
            if len(shared) < len(article_sizes) and not is_same_article:
                votes.update(shared)
                if (n_compared := n_compared + 1) == self.n_partners:
                    break
        min_votes = max(n_compared / 2, 1)
        return [
            votes[i] >= (self.n_partners if size else min_votes)
            for i, size in enumerate(article_sizes)
        ]

    def compare_run(self, rows: pa.Table) -> pa.Table:
        """Flag template lines in one run of pages; ``rows`` includes overlap from adjacent runs."""
        pages = rows.sort_by("position").to_pylist()
        results = []
        offsets = [
            sign * distance for distance in range(1, self.reach + 1) for sign in (-1, 1)
        ]
        for index, page in enumerate(pages):
            if page["position"] // _PAGES_PER_RUN == page["run"]:
                neighbours = [
                    pages[index + offset]
                    for offset in offsets
                    if 0 <= index + offset < len(pages)
                ]
                if any(flags := self.is_template(page, neighbours)):
                    results.append({"digest": page["digest"], "is_template": flags})
        schema = pa.schema({"digest": pa.binary(), "is_template": pa.list_(pa.bool_())})
        return pa.Table.from_pylist(results, schema)


def _page_digest() -> Column:
    return digest(concat(F.hex(digest("url")), F.hex(digest("html"))))


def _find_template_lines(
    pages: DataFrame, lines: Column, detector: TemplateDetector
) -> DataFrame:
    """Return ``digest`` and ``is_template`` for each distinct page with any template lines."""
    parsed = pages.select(
        _page_digest().alias("digest"),
        lower(regexp_extract("url", _URL_PATTERN, 1)).alias("host"),
        regexp_replace(
            regexp_extract("url", _URL_PATTERN, 2), _URL_NOISE_PATTERN, ""
        ).alias("address"),
        lines.alias("lines"),
    ).filter(col("host") != "")
    hashed = parsed.withColumns(
        {
            "hashes": transform("lines", lambda line: xxhash64(line["text"])),
            "article_sizes": transform(
                "lines",
                lambda line: octet_length(line["text"])
                * line["is_article"].cast("int"),
            ),
        }
    )
    with Workspace() as workspace:
        sort_columns = ["host", "address", "digest"]
        indexed = with_positions(
            workspace, hashed.drop("lines").distinct(), sort_columns, lit(1)
        )
        bounds = (
            col("position") + offset for offset in (-detector.reach, detector.reach)
        )
        runs = sequence(*(floor(bound / _PAGES_PER_RUN) for bound in bounds))
        grouped = indexed.withColumn("run", explode(runs)).groupBy("run")
        schema = "digest binary, is_template array<boolean>"
        return stored(
            grouped.applyInArrow(lambda rows: detector.compare_run(rows), schema)
        )


def extract_main_text(
    pages: DataFrame, detector: TemplateDetector = TemplateDetector()
) -> DataFrame:
    """Add ``text`` (the full ``html``'s non-boilerplate lines joined by spaces) and ``n_chars``.

    A null or empty page yields an empty text. A page with no usable ``url``, or no other pages on
    its host, is filtered by markup only. A page is never compared with a duplicate of itself or its
    article, or with another fetch of the same URL, so duplicate rows do not affect the result.
    """
    lines = apply_to_texts(pages.sparkSession, detector.lines, _LINES_SCHEMA, "html")
    lines_col, key_col, lookup_col = (
        unique_column_name(pages, prefix) for prefix in ("lines", "page", "verdict")
    )
    parsed = pages.withColumns({lines_col: lines, key_col: _page_digest()})
    flagged = with_lookup(
        parsed, col(key_col), _find_template_lines(pages, lines, detector), lookup_col
    )

    is_template = col(lookup_col)["is_template"]
    content_lines = F.filter(
        col(lines_col)["text"], lambda _, i: ~get(is_template, i).eqNullSafe(True)
    )
    extracted = flagged.withColumn("text", array_join(content_lines, " ")).drop(
        lines_col, key_col, lookup_col
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))

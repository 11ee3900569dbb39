"""HTML extraction tests on handwritten pages, and on random pages checked against a reference DOM.

All markup is synthetic, and any malformed markup is intentional.
"""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support import dom
from tests.support.builders import (
    fixture,
    match,
    create_pages_df,
    build_player_row,
    build_schedule_page,
)
from tests.support.compare import collect_dicts, collect_sorted_tuples
from touchline.operators import cells, grids, matches, players, reports, schedules
from touchline.sources import html
from touchline.sources.markup import Elements


def parse_pages(*pages: str | bytes | None) -> Elements:
    return Elements.pages(pa.array(pages, pa.binary()))


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<div> a\n\t b&nbsp; c </div>", "a b c"),
        (
            "<div>Hill &amp; Vale &#214;&#x27;&ndash;&amp;lt;</div>",
            "Hill & Vale Ö'–&lt;",
        ),
        ("<div>R&<b>amp;</b></div>", "R&amp;"),
        ("<div>a<div>b</div>c</div>d", "abc"),
        ("<DIV>a</Div >b", "a"),
        ("<div>a<!-- </div> <div>x -->b</div>", "ab"),
        (
            "<div>a<script>if (1<2) '</div><!--'</SCRIPT>b<style>td>a{}</style>c</div>",
            "abc",
        ),
        ("<div title='a > b <!--' lang=\"<div>\">c</div><!-- -->", "c"),
        ("<div title=it's>a</div><p title='b'>", "a"),
        ("<div>1 < 2 << 3 > 2 <é</div>", "1 < 2 << 3 > 2 <é"),
        ("<div><p>a<p>b<li>c</div>d", "abc"),
        ("<div>breaks <b>off", "breaks off"),
        ('<div>breaks<b class="of', "breaks"),
        ("<div>breaks<!-- off", "breaks"),
        ("<div></div>", ""),
        ("<!-- <div>a</div> --><divider>b</divider>", None),
        ("div>a", None),
        ("", None),
        (None, None),
        (b"<div>\xff\xe9<!-- x -->a</div>", "��a"),
    ],
)
def test_extracts_text_of_first_div(markup, text):
    pages = parse_pages("<div><div>left open", markup, "</div><div>next</div>")
    assert pages.find_all("div").first().text().to_pylist() == [
        "left open",
        text,
        "next",
    ]


@pytest.mark.parametrize(
    ("tag", "value"),
    [
        ('<a href="x&amp;y">', "x&y"),
        ("<a HREF = 'X y'>", "X y"),
        ("<a href=/x/ href=second>", "/x/"),
        ('<a title="href=decoy" data-href=decoy href="a<b>">', "a<b>"),
        ("<a href>", ""),
        ("<a>", None),
    ],
)
def test_extracts_attribute_value(tag, value):
    assert parse_pages(tag).find_all("a").attribute("href").to_pylist() == [value]


@pytest.mark.parametrize(
    ("content", "is_sole"),
    [
        ("note", True),
        (" ", True),
        ("<em><b>note</b></em>", True),
        ("", False),
        ("<em></em>", False),
        ("see <a>note</a>", False),
        ("<em>note</em> ", False),
        ("<br>note", False),
        ("<em></em>note", False),
        ("<script>note</script>", False),
    ],
)
def test_has_sole_text(content, is_sole):
    assert parse_pages(f"<td>{content}</td> ").find_all(
        "td"
    ).has_sole_text().to_pylist() == [is_sole]


def test_duplicate_ids_resolve_to_first_element():
    elements = parse_pages(
        "<p data-id=x>0</p><p ID=x>1</p><table id='x'>2</table><i id=X>3</i>",
        "<b id=x>4",
    ).identified()
    assert elements.per_parent(elements.text()).to_pylist() == [["1", "3"], ["4"]]


def element(name: str, attributes: list[str], children: list[str], shout: bool) -> str:
    return f"<{' '.join([name.upper() if shout else name, *attributes])}>{''.join(children)}</{name}>"


LEAVES = st.sampled_from(
    [
        "a",
        " ",
        "é\n",
        "&amp;",
        "1 < 2",
        "<br>",
        "<!--<div>-->",
        "<script>'<a id=x>'</script>",
    ]
)
ATTRIBUTES = st.lists(
    st.sampled_from(
        ["id=x", "id='y'", 'ID="x"', 'class="a b"', "title='<a>'", "hidden"]
    ),
    max_size=3,
)
TREES = st.recursive(
    LEAVES,
    lambda children: st.builds(
        element,
        st.sampled_from(["div", "a"]),
        ATTRIBUTES,
        st.lists(children),
        st.booleans(),
    ),
    max_leaves=12,
)
PAGES = st.builds(
    lambda parts: "".join(parts).removesuffix("</div>"), st.lists(TREES, max_size=3)
)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(PAGES, min_size=1, max_size=4))
def test_random_pages_match_reference_dom(pages):
    def to_rows(elements: Elements) -> list[tuple]:
        columns = (
            elements.name(),
            elements.attribute("title"),
            elements.text(),
            elements.has_sole_text(),
        )
        return list(zip(elements.parents, *(column.to_pylist() for column in columns)))

    def get_expected_rows(find_nodes) -> list[tuple]:
        nodes = (
            (page_no, node)
            for page_no, page in enumerate(pages)
            for node in find_nodes(dom.parse_html(page))
        )
        return [
            (
                page_no,
                node.tag,
                node.attributes.get("title"),
                node.text,
                node.has_sole_text,
            )
            for page_no, node in nodes
        ]

    assert to_rows(parse_pages(*pages).find_all("div", "a")) == get_expected_rows(
        lambda tree: tree.find_all("div", "a")
    )
    assert to_rows(parse_pages(*pages).identified()) == get_expected_rows(
        lambda tree: tree.ids().values()
    )


def test_table_layouts(spark):
    layouts = {
        "<tr><td>a<td>b<tr><th>c": [["a", "b"], ["c"]],
        "<tr><td colspan=2>a</td><td colspan=x>b</td><td colspan=0>c</td></tr>": [
            ["a", "a", "b", "c"]
        ],
        "<tr><td rowspan=3>a<td>b<td rowspan=2>c<tr><td>d<td>e<tr>": [
            ["a", "b", "c"],
            ["a", "d", "c", "e"],
            ["a"],
        ],
        "<tr><td>a<td>b<td rowspan=9>c<tr><td>d": [["a", "b", "c"], ["d", None, "c"]],
        "<tr><td>a<table><tfoot><tr><td>b<td>c</table>d<td>e</table><table><tr><td>f": [
            ["abcd", "e"]
        ],
        "<tfoot><tr><td>a<tbody><tr><td>b</tbody><thead><tr><th>c</thead><tr><td>d": [
            ["b"],
            ["d"],
        ],
        "": [],
    }
    pages_df = create_pages_df(
        spark, *(("", f"<table>{layout}") for layout in layouts), ("", "<p>No table")
    )
    rows = collect_dicts(
        html.extract_table_rows(pages_df).orderBy("page_id").select("body")
    )
    assert [row["body"] and [*map(by_column, row["body"])] for row in rows] == [
        *layouts.values(),
        None,
    ]


def by_column(row: dict) -> list[str | None]:
    widths = np.diff(row["ends"] or range(1, len(row["texts"]) + 1), prepend=0)
    return [text for text, width in zip(row["texts"], widths) for _ in range(width)]


def test_random_cell_spans_match_reference_grid(spark):
    rng = random.Random(1)

    def build_random_row() -> str:
        spans = [
            (rng.choice((1, 1, 2, 5)), rng.choice((1, 1, 2, 4)))
            for _ in range(rng.randrange(4))
        ]
        return f"<tr>{''.join(f'<td colspan={colspan} rowspan={rowspan}>{rng.random()}</td>' for colspan, rowspan in spans)}</tr>"

    tables = [
        f"<table>{''.join(build_random_row() for _ in range(6))}</table>"
        for _ in range(200)
    ]
    positions_df = grids.positions(
        html.extract_table_rows(
            create_pages_df(spark, *(("", table) for table in tables))
        )
    )
    assert collect_sorted_tuples(
        positions_df, "page_id", "row_no", "col_no", "cell_text"
    ) == sorted(
        (page_id, row_no, *cell)
        for page_id, table in enumerate(tables, 1)
        for row_no, texts in enumerate(
            dom.expand_cell_spans(dom.parse_html(table).find("table").rows())
        )
        for cell in texts.items()
    )


def build_wide_table(span: int | str) -> tuple[str, str]:
    body = f"<tr><td colspan={span} rowspan={span}>a<td>b<tr><td>c"
    return "", f"<table><thead><tr><th colspan={span}>A<th>B<tbody>{body}"


def test_wide_cell_expands_to_all_spanned_columns(spark, monkeypatch):
    monkeypatch.setattr(grids, "COLUMNS_AT_ONCE", 500)
    first_row_df = grids.positions(
        html.extract_table_rows(create_pages_df(spark, build_wide_table(1200)))
    ).where("row_no = 0")
    expected = [*((col_no, "A", "a") for col_no in range(1200)), (1200, "B", "b")]
    assert (
        collect_sorted_tuples(first_row_df, "col_no", "header", "cell_text") == expected
    )


def test_huge_span_is_not_materialized(spark):
    pages_df = create_pages_df(
        spark, build_wide_table(10**17), build_wide_table("9" * 5000)
    )
    result_df = grids.extract_rows_by_header(
        html.extract_table_rows(pages_df), {"a": "A", "b": "B", "c": "C"}
    )
    assert collect_sorted_tuples(result_df.where("page_id = 1")) == [
        (1, 0, "a", "b", None),
        (1, 1, "a", "c", None),
    ]
    assert collect_sorted_tuples(result_df.where("page_id = 2"), "a") == [
        ("a",),
        ("a",),
    ]


def test_truncated_or_corrupt_pages_do_not_fail_job(spark):
    rng = random.Random(2)
    fuzz_tokens = [
        "<",
        ">",
        '"',
        "'",
        "<!--",
        "</",
        "<table>",
        "</table>",
        "<tr>",
        "<td rowspan=99 colspan=9999999999>",
    ]
    fuzz_tokens += [
        "&#",
        "&#x110000;",
        "&#xD800;",
        f"&#{'7' * 5000}",
        f" id=&#{'0' * 5000}1;",
        "<script>",
        "<é",
        "𝒜",
        "\0",
    ]

    def corrupt_page(url: str, page: str) -> tuple[str, str]:
        for _ in range(rng.randrange(6)):
            offset = rng.randrange(len(page))
            page = (
                page[:offset]
                + rng.choice(fuzz_tokens)
                + page[offset + rng.choice((0, 1, 40, 10**6)) :]
            )
        return url, page

    matches_df = matches.captures(
        create_pages_df(
            spark,
            *(
                corrupt_page(*match(players=build_player_row("f1", "A")))
                for _ in range(600)
            ),
        )
    )
    schedules_df = schedules.captures(
        create_pages_df(
            spark,
            *(
                corrupt_page(*build_schedule_page(fixture(), fixture()))
                for _ in range(600)
            ),
        )
    )
    assert (
        len(collect_dicts(reports.read_sheets(matches_df)))
        == len(collect_dicts(schedules.check(schedules_df)))
        == 600
    )
    assert collect_dicts(cells.bad_cells(matches_df)) and collect_dicts(
        players.player_reports(matches_df)
    )


def test_pages_larger_than_chunk_size_are_fully_parsed(spark, monkeypatch):
    monkeypatch.setattr(html, "CHUNK_BYTES", 1000)
    sizes = [1, 5000, 0, *range(60)]
    pages_df = create_pages_df(
        spark, *(("", "<table id=t>" + "<tr><td>a</td></tr>" * size) for size in sizes)
    )
    sizes_df = (
        html.extract_table_cells(pages_df, lit("t"))
        .orderBy("page_id")
        .select(F.size("body").alias("size"))
    )
    assert [row["size"] for row in collect_dicts(sizes_df)] == sizes

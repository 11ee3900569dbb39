"""Check schedule and listing page queries against a reference implementation that parses the full DOM."""

from collections import Counter
from itertools import pairwise, zip_longest

from tests.support import brute_force
from tests.support.brute_force import (
    HEADERS,
    distinct,
    group_rows,
    has_td,
    is_spacer,
    select_fields,
    value,
)
from tests.support.compare import assert_rows_equal
from touchline import schemas
from touchline.operators import queries as operators
from touchline.plans import queries as jobs
from touchline.quality import queries as quality
from touchline.steps import schedules as steps


def iter_body_rows(folder):
    for page in folder.schedules:
        for row_no, (row, texts) in enumerate(
            zip(page.table.body, page.table.texts) if page.table else []
        ):
            yield page, row_no, row, texts


def is_filled(row, texts):
    return has_td(row) and any(map(value, texts.values()))


def completed(folder):
    return [game for page in folder.schedules for game in page.completed]


def test_season_calendar(spark, folder):
    assert_rows_equal(jobs.season_calendar(spark, folder.path), folder.calendar())


def test_season_calendar_for_selected_seasons(spark, folder):
    assert_rows_equal(
        jobs.season_calendar(spark, folder.path, [9], ["2023-2024"], 21),
        folder.weekly_calendar(),
    )


def test_schedule_page_rejects(spark, folder):
    expected = [
        {"page_id": page.page_id, "url": page.url, "fault": fault}
        for page in folder.schedules
        for fault in page.faults
    ]
    assert_rows_equal(jobs.schedule_page_rejects(spark, folder.path), expected)


def test_html_table_rows(spark, folder):
    headers = ["Wk", "Date", "Home", "xG", "Score", "Away", "Match Report", "Notes"]
    expected, row_counts = [], Counter()
    for page, _, row, texts in iter_body_rows(folder):
        if is_filled(row, texts):
            values = {
                name.lower().replace(" ", "_"): page.table.under(texts, name)
                for name in headers
            }
            expected.append(
                {"page_id": page.page_id, "row_no": row_counts[page], **values}
            )
            row_counts[page] += 1
    assert_rows_equal(operators.html_table_rows(spark, folder.path), expected)


def test_html_table_cells(spark, folder):
    expected = [
        {
            "page_id": page.page_id,
            "row_no": row_no,
            "cell_no": cell_no,
            "tag": cell.tag,
            "row_class": row.attributes.get("class"),
            "cell_class": cell.attributes.get("class"),
            "data_stat": cell.stat,
            "cell_text": cell.text or None,
            "href": cell.find("a") and cell.find("a").attributes.get("href"),
        }
        for page, row_no, row, _ in iter_body_rows(folder)
        if not is_spacer(row)
        for cell_no, cell in enumerate(row.cells())
    ]
    assert_rows_equal(operators.html_table_cells(spark, folder.path), expected)


def test_zip_by_position(spark, folder):
    expected = [
        {
            "page_id": page.page_id,
            "pos": pos,
            "home_team": by_text and by_text["home_team"],
            "away_team": by_text and by_text["away_team"],
            "id": by_markup and by_markup["id"],
            "aligned": by_text is by_markup,
        }
        for page in folder.schedules
        for pos, (by_text, by_markup) in enumerate(
            zip_longest(
                page.completed,
                [fixture for fixture in page.fixtures if fixture["by_markup"]],
            )
        )
    ]
    assert_rows_equal(operators.zip_by_position(spark, folder.path), expected)
    misaligned = {row["page_id"] for row in expected if not row["aligned"]}
    assert misaligned == {
        page.page_id for page in folder.schedules if "row_mismatch" in page.faults
    }


def test_schedule_changes(spark, folder):
    expected = []
    for captures in group_rows(
        (page for page in folder.schedules if not page.faults), lambda page: page.url
    ).values():
        for earlier, later in pairwise(captures):
            old, new = (
                {row["id"]: row for row in reversed(page.calendar()) if row["id"]}
                for page in (earlier, later)
            )
            changes = [
                (key, "added" if key in new else "removed", None, None)
                for key in old.keys() ^ new.keys()
            ]
            changes += [
                (key, name, str(old[key][name]), str(new[key][name]))
                for key in old.keys() & new.keys()
                for name in (*HEADERS, "home_id", "away_id")
                if old[key][name] != new[key][name]
            ]
            page_ids = {"page_id": later.page_id, "previous_page_id": earlier.page_id}
            expected += [
                page_ids | dict(zip(("id", "change", "old_value", "new_value"), change))
                for change in changes
            ]
    assert_rows_equal(quality.schedule_changes(spark, folder.path), expected)


def test_noted_games(spark, folder):
    latest_by_id = {
        fixture["id"]: fixture
        for page in folder.schedules
        for fixture in page.fixtures
        if fixture["id"]
    }
    columns = (
        "id",
        "competition_id",
        "season",
        "page_id",
        "home_team",
        "score",
        "away_team",
        "note",
    )
    rows_with_notes = [
        select_fields(row, *columns) for row in latest_by_id.values() if row["note"]
    ]
    expected = [
        row | {"stored": row["id"] in folder.ids("games")} for row in rows_with_notes
    ]
    assert_rows_equal(quality.noted_games(spark, folder.path), expected)


def test_page_layouts(spark, folder):
    headers = [
        (page, set(page.table.headers.values()) - {""})
        for page in folder.schedules
        if page.table
    ]
    occurrences = [
        ("schedule", name, page.fetched_at) for page, names in headers for name in names
    ]
    occurrences += [
        (row["section"], row["stat"], page.fetched_at)
        for page in folder.matches
        for row in page.totals()
    ]
    required_columns = {
        ("schedule", name) for name in (*HEADERS.values(), "Match Report", "Notes")
    }
    required_columns |= {
        (section, stat.cell)
        for section, stats in schemas.FOOTER_STATS.items()
        for stat in stats
    }
    expected = [
        {
            "table_kind": kind,
            "column_name": name,
            "tables": len(rows),
            "needed": (kind, name) in required_columns,
        }
        | {"first_seen": min(rows)[2], "last_seen": max(rows)[2]}
        for (kind, name), rows in group_rows(occurrences, lambda row: row[:2]).items()
    ]
    assert_rows_equal(quality.page_layouts(spark, folder.path), expected)


def test_drops_blank_and_spacer_rows(spark, folder):
    def summarize_rows(predicate):
        return [
            {
                "page_id": page.page_id,
                "row_no": row_no,
                "row_class": row.attributes.get("class"),
            }
            | {"texts": "|".join(texts[col_no] for col_no in sorted(texts))}
            for page, row_no, row, texts in iter_body_rows(folder)
            if predicate(row, texts)
        ]

    assert_rows_equal(
        steps.drop_blank_rows(spark, folder.path), summarize_rows(is_filled)
    )
    assert_rows_equal(
        steps.drop_spacer_rows(spark, folder.path),
        summarize_rows(lambda row, _: not is_spacer(row)),
    )


def test_extracts_completed_games(spark, folder):
    games = completed(folder)
    key_columns = ("page_id", "row_no")
    linked_games = [
        fixture
        for page in folder.schedules
        for fixture in page.fixtures
        if fixture["by_markup"]
    ]
    ids = [
        select_fields(game, *key_columns, "id", "home_id", "away_id")
        for game in linked_games
    ]
    assert_rows_equal(
        steps.completed_games(spark, folder.path),
        [select_fields(game, *key_columns) | game["raw"] for game in games],
    )
    assert_rows_equal(steps.completed_game_links(spark, folder.path), ids)
    assert_rows_equal(
        steps.fixture_columns(spark, folder.path),
        [select_fields(game, *key_columns, *HEADERS) for game in games],
    )


def test_parses_gameweeks_dates_and_links(spark, folder):
    for name, query in (("gameweek", steps.gameweek_cast), ("date", steps.parse_date)):
        value_counts = Counter(
            (game["raw"][name], game[name]) for game in completed(folder)
        )
        expected = [
            {"text": text, name: parsed, "row_count": count}
            for (text, parsed), count in value_counts.items()
        ]
        assert_rows_equal(query(spark, folder.path), expected)
    links = [
        link
        for game in completed(folder)
        for link in game["links"]
        if link and "href" in link.attributes
    ]
    expected = distinct(
        {
            "href": link.attributes["href"],
            "id": brute_force.extract_link_id(link, "squads"),
        }
        for link in links
    )
    assert_rows_equal(steps.link_ids(spark, folder.path), expected)


def test_row_count_and_null_checks(spark, folder):
    counts = [
        {
            "page_id": page.page_id,
            "by_text": len(page.completed),
            "by_markup": sum(fixture["by_markup"] for fixture in page.fixtures),
            "disagreeing": sum(
                fixture["by_markup"] != fixture["by_text"] for fixture in page.fixtures
            ),
        }
        for page in folder.schedules
        if page.fixtures
    ]
    assert_rows_equal(steps.check_row_counts(spark, folder.path), counts)
    games_with_nulls = [
        game
        for game in completed(folder)
        if None in [*game["raw"].values(), *game["links"]]
    ]
    expected = [
        select_fields(game, "page_id", "row_no") | game["raw"]
        for game in games_with_nulls
    ]
    assert_rows_equal(steps.check_fixture_nulls(spark, folder.path), expected)


def test_calendar_transformations(spark, folder):
    uncapped = folder.calendar(float("inf"))
    columns = schemas.CALENDAR.names
    assert_rows_equal(
        steps.row_ordinal(spark, folder.path),
        [select_fields(row, "page_id", "pos", "id") for row in uncapped],
    )
    seasons = distinct(
        select_fields(row, "id", "competition_id", "season") for row in uncapped
    )
    assert_rows_equal(steps.tag_season(spark, folder.path), seasons)
    assert_rows_equal(
        steps.gameweek_cap(spark, folder.path), folder.requested_calendar()
    )
    sources = {"pages": folder.calendar(), "staged": folder.table("calendar_rows")}
    union_rows = [
        {"source": source, **select_fields(row, *columns)}
        for source, rows in sources.items()
        for row in rows
    ]
    assert_rows_equal(steps.union_all(spark, folder.path), union_rows)


def test_html_first_table(spark, folder):
    expected = [
        {"page_id": page_id, "row_no": row_no, "col_no": col_no}
        | {"header": table.headers.get(col_no) or None, "cell_text": value(text)}
        for page_id, table in folder.listings.items()
        for row_no, texts in enumerate(table.texts + table.footer_texts)
        for col_no, text in texts.items()
    ]
    assert_rows_equal(operators.html_first_table(spark, folder.path), expected)


def test_listing_endpoints(spark, folder):
    hosts = []
    for page_id, table in folder.listings.items():
        rows = enumerate(table.texts + table.footer_texts)
        for pos, (row_no, texts) in enumerate(
            row for row in rows if table.under(row[1], "Https") == "yes"
        ):
            host = table.under(texts, "IP Address")
            port = brute_force.integer(table.under(texts, "Port"))
            hosts.append(
                {
                    "page_id": page_id,
                    "pos": pos,
                    "row_no": row_no,
                    "host": host,
                    "port": port,
                }
            )

    def format_endpoint(row):
        return None if None in row.values() else f"http://{row['host']}:{row['port']}"

    first_hosts = [row for row in hosts if row["pos"] < 50]
    with_endpoints = [row | {"endpoint": format_endpoint(row)} for row in first_hosts]
    assert_rows_equal(operators.listing_endpoints(spark, folder.path), with_endpoints)
    assert_rows_equal(steps.flag_filter(spark, folder.path), hosts)
    assert_rows_equal(steps.first_n_rows(spark, folder.path), first_hosts)
    endpoint_counts = Counter(filter(None, map(format_endpoint, hosts)))
    expected_counts = [
        {"endpoint": address, "mentions": count}
        for address, count in endpoint_counts.items()
    ]
    assert_rows_equal(steps.endpoint_concat(spark, folder.path), expected_counts)

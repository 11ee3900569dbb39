"""Tests for reconstructing email threads from quoted text. All messages are synthetic."""

import random
import re
import textwrap

from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    add_conflicting_columns,
    create_text_df,
)
from tests.support.compare import get_final_plan, collect_sorted_tuples
from touchline import settings
from touchline.llm import quotations


def create_messages_df(spark, rows):
    return create_text_df(spark, rows, "message_id").withColumn(
        "role", lit(None).cast("string")
    )


def format_quote(text: str) -> str:
    return "On Monday, Someone wrote:\n" + textwrap.indent(
        text, "> ", lambda line: True
    )


def test_reconstructs_handwritten_thread(spark):
    emails = [
        "Does anyone know a good dentist? Mine has just retired.\r\nThanks.",
        "On Monday, Ann wrote:\n\n> DOES anyone know\n> a good dentist?\n\nTry the one on Mill Street.",
        "> > Does anyone know a good dentist?\n>\n> Try the one on Mill Street.\nIt closed.\n"
        ">> Thanks.\nShe wrote:\nsorry",
        "Late answer.\n>Something from a mail that was lost.\n>> Mine has just retired.",
        "> Thanks.\nToo short to tell, and 2 > 1.",
    ]
    assert collect_sorted_tuples(
        quotations.link_quotations(create_messages_df(spark, enumerate(emails))).drop(
            "role"
        )
    ) == [
        (
            0,
            0,
            0,
            None,
            0,
            "Does anyone know a good dentist? Mine has just retired.\nThanks.",
        ),
        (0, 1, 1, 0, 1, "Try the one on Mill Street."),
        (0, 2, 2, 1, 2, "It closed.\nShe wrote:\nsorry"),
        (0, 3, 3, 0, 1, "Late answer."),
        (4, 0, 4, None, 0, "Too short to tell, and 2 > 1."),
    ]


def test_reconstructs_random_reply_trees_when_groups_are_split(spark, configure):
    configure(settings.MAX_GROUP_ROWS_CONF, 10)
    rng, emails, expected = random.Random(0), [], []
    for message_id in range(120):
        body = f"{generate_text(12, message_id)}. Sent from my telephone, as always."
        parent_id = (
            None
            if message_id % 50 == 0
            else message_id - 1 if message_id < 20 else rng.randrange(message_id)
        )
        emails.append(
            body if parent_id is None else f"{body}\n{format_quote(emails[parent_id])}"
        )
        root_id, depth = (
            (message_id, 0)
            if parent_id is None
            else (expected[parent_id][0], expected[parent_id][4] + 1)
        )
        expected.append(
            (
                root_id,
                sum(row[0] == root_id for row in expected),
                message_id,
                parent_id,
                depth,
                body,
            )
        )
    linked_df = quotations.link_quotations(create_messages_df(spark, enumerate(emails)))
    assert collect_sorted_tuples(linked_df.drop("role")) == sorted(expected)

    chats = sorted(quotations.group_into_chats(linked_df, max_turns=8).collect())
    assert [turn.message_id for chat in chats for turn in chat.turns] == [
        row[2] for row in sorted(expected)
    ]
    assert max(len(chat.turns) for chat in chats) == 8
    assert not re.search("Python|Arrow|Pandas", get_final_plan(linked_df))


def test_links_quote_to_latest_earlier_matching_message(spark):
    rows = [
        ("a", 5, "Yes."),
        ("b", None, "Yes."),
        ("c", 5, "> yes\nYes."),
        ("d", 9, "Yes."),
        ("e", 1, "> Yes!"),
    ]
    messages_df = spark.createDataFrame(rows, "key string, at int, body string")
    linked_df = quotations.link_quotations(
        messages_df, "key", "body", role="key", sent="at"
    )
    assert collect_sorted_tuples(
        linked_df.where("depth > 0"), "message_id", "parent_id"
    ) == [("c", "a"), ("e", "b")]


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    long_text = "\n".join(f"{generate_text(6, seed)}." for seed in range(20_000))
    texts = [
        *EDGE_CASE_TEXTS,
        ">" * 50_000,
        long_text,
        f"{format_quote(long_text)}\nAgreed.",
    ]
    last_id = len(texts) - 1
    messages_df = create_messages_df(
        spark, [*enumerate(texts), (last_id, texts[last_id]), (None, "No id.")]
    )
    linked_df = quotations.link_quotations(
        add_conflicting_columns(messages_df, "turn", "level", "blocks", "sent")
    )
    expected = [
        (i, None, (text or "").strip())
        for i, text in enumerate([*EDGE_CASE_TEXTS, "", long_text])
    ]
    assert collect_sorted_tuples(linked_df, "message_id", "parent_id", "text") == [
        *expected,
        (last_id, last_id - 1, "Agreed."),
    ]
    assert quotations.group_into_chats(
        quotations.link_quotations(create_messages_df(spark, []))
    ).isEmpty()

"""Reconstruct conversation threads from quoted text in email and forum messages, using only built-in Spark functions.

Each message is split into blocks by quote level, the number of leading ">" markers on a line. Each block and each of
its sentences is normalised and hashed. Quoted hashes are joined to the latest earlier message that contains them as
unquoted text, and the source with the most matching text at the shallowest level becomes the parent. Hashes are
shuffled in place of the text until the threads are resolved.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_sort,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    inline_outer,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    trim,
    when,
    xxhash64,
    zip_with,
)

from touchline.llm import corpus
from touchline.operators.keys import last_per_key, look_up
from touchline.operators.ordering import with_row_number, with_running_totals
from touchline.runtime import written

QUOTE_PREFIX_PATTERN = r"^ {0,3}>[> \t]*"
# Matches the attribution line that email clients insert before a quote, in four languages.
ATTRIBUTION_PATTERN = r"\b(wrote|writes|schrieb[^:]{0,120}|a écrit|escribió)\s?:\s*$"
SENTENCE_END_PATTERN = r"[.!?]\s"
# Matches any word separator other than a single space.
IRREGULAR_SEPARATOR_PATTERN = r"[^\p{L}\p{N}](?:[^\p{L}\p{N}]+|(?<! ))"
# Sentences shorter than this after normalisation are too common to identify a message. Whole blocks are exempt.
MIN_SENTENCE_LENGTH = 16


def link_quotations(
    messages: DataFrame,
    id_column: str = "message_id",
    text: str = "text",
    role: str = "role",
    sent: str | None = None,
) -> DataFrame:
    """Link each message to the message it quotes and assign it to a conversation.

    Returns one row per message: ``conversation_id``, ``turn``, ``message_id``, ``parent_id``, ``depth``, ``role`` and
    ``text``, which has quotes and attribution lines removed. A message with no matching quote has no parent and is the
    root of a conversation, which takes its id. If the quoted message is missing, a nested quote can still link to an
    earlier one. ``depth`` is the distance from the root. ``turn`` is the 0-based position within the conversation in
    send order, so a reply always follows its parent.

    Send order is by ``sent`` (if given, nulls first) and then by id. When sources tie on quoted text length, the later
    one is the parent. Null texts are treated as empty, null roles stay null, and texts are never truncated. Rows with
    a null id are dropped, and rows are deduplicated by id, keeping the greatest text. Other columns are ignored.
    """
    messages = corpus.deduplicate_by_id(messages, id_column, text).select(
        col(id_column).alias("id"),
        *([col(sent).alias("sent")] if sent else []),
        col(role).alias("role"),
        _split_quote_blocks(corpus.readable(text)).alias("blocks"),
    )
    order_by = ["sent", "id"] if sent else ["id"]
    threads = messages.select(*order_by).join(
        _add_thread_roots(_find_parents(messages, order_by)), "id", "left"
    )
    threads = with_row_number(
        threads.withColumn("opening", coalesce("opening", "id")),
        ["opening"],
        order_by,
        "turn",
    )
    unquoted_text = array_join(
        F.filter("blocks", lambda block: block["level"] == 0)["text"], "\n"
    )
    return threads.join(
        messages.select("id", "role", unquoted_text.alias("text")), "id"
    ).selectExpr(
        "opening AS conversation_id",
        "turn",
        "id AS message_id",
        "parent_id",
        "nvl(depth, 0) AS depth",
        "role",
        "text",
    )


def group_into_chats(linked_messages: DataFrame, max_turns: int = 64) -> DataFrame:
    """Group the output of ``link_quotations`` into ``conversation_id``, 0-based ``part`` and ordered ``turns``.

    Conversations longer than ``max_turns`` are split into multiple parts to bound the row size.
    """
    turns = array_sort(
        collect_list(struct("turn", "message_id", "parent_id", "role", "text"))
    )
    return linked_messages.groupBy(
        "conversation_id", floor(col("turn") / max_turns).alias("part")
    ).agg(turns.alias("turns"))


def _split_quote_blocks(text: Column) -> Column:
    """Split text into blocks of consecutive lines with the same quote ``level``.

    Quote markers and attribution lines are stripped from each block's ``text``, and blank blocks are dropped.
    """

    def parse_line(line: Column) -> Column:
        level = length(
            translate(regexp_extract(line, QUOTE_PREFIX_PATTERN, 0), " \t", "")
        )
        return struct(
            level.alias("level"),
            regexp_replace(line, QUOTE_PREFIX_PATTERN, "").alias("text"),
        )

    def drop_attributions(lines: Column) -> Column:
        def is_attribution(line: Column, idx: Column) -> Column:
            next_line = get(
                lines, idx + when(get(lines, idx + 1)["text"] == "", 2).otherwise(1)
            )
            return coalesce(next_line["level"] > line["level"], lit(False)) & line[
                "text"
            ].rlike(ATTRIBUTION_PATTERN)

        return F.filter(lines, lambda line, idx: ~is_attribution(line, idx))

    def group_into_blocks(lines: Column) -> Column:
        def get_level(idx: Column) -> Column:
            return get(lines, idx)["level"]

        def build_block(start: Column, end: Column) -> Column:
            block_text = array_join(
                F.slice(lines, start + 1, coalesce(end - start, lit(0)))["text"], "\n"
            )
            return struct(
                get_level(start).alias("level"),
                btrim(block_text, lit(" \t\n")).alias("text"),
            )

        boundaries = F.filter(
            sequence(lit(0), size(lines)),
            lambda i: ~get_level(i).eqNullSafe(get_level(i - 1)),
        )
        return corpus.bind_once(
            boundaries,
            lambda arr: zip_with(arr, F.slice(arr, 2, size(arr)), build_block),
        )

    for line_ending in ("\r\n", "\r"):
        text = replace(text, lit(line_ending), lit("\n"))
    lines = corpus.bind_once(
        transform(split(text, "\n"), parse_line), drop_attributions
    )
    return F.filter(
        corpus.bind_once(lines, group_into_blocks), lambda block: block["text"] != ""
    )


def _extract_passages(messages: DataFrame, order_by: list[str]) -> DataFrame:
    """Return the ``level``, hash and length of each block and of each sentence that meets the minimum length.

    Blocks are exploded with ``inline_outer``. With a non-outer generator, Spark would parse each message twice more
    to check whether it has any blocks.
    """

    def normalise(sentence: Column) -> Column:
        return trim(regexp_replace(sentence, IRREGULAR_SEPARATOR_PATTERN, " "))

    def build_passages(sentences: Column) -> Column:
        long_sentences = F.filter(
            sentences, lambda sentence: length(sentence) >= MIN_SENTENCE_LENGTH
        )
        return array_remove(
            array_union(
                long_sentences, array(array_join(array_remove(sentences, ""), " "))
            ),
            "",
        )

    sentences = transform(split(lower("text"), SENTENCE_END_PATTERN), normalise)
    return (
        messages.select(*order_by, inline_outer("blocks"))
        .select(
            *order_by,
            "level",
            explode(corpus.bind_once(sentences, build_passages)).alias("words"),
        )
        .select(
            *order_by,
            "level",
            xxhash64("words").alias("passage"),
            length("words").alias("weight"),
        )
    )


def _find_parents(messages: DataFrame, order_by: list[str]) -> DataFrame:
    """Return the ``id`` and ``parent_id`` of each reply.

    The unquoted occurrences of a passage are numbered by a running count in send order. Each quote joins on the count
    at its own position, so the join yields one row per quote even if millions of messages write and quote the passage.
    """
    passages = _extract_passages(messages, order_by).withColumn(
        "is_own", col("level") == 0
    )
    numbered = with_running_totals(
        passages,
        ["passage"],
        [*order_by, "is_own"],
        {"writer": col("is_own").cast("int")},
    )
    sources = numbered.where("is_own").select(
        "passage", "writer", struct(*order_by).alias("source")
    )
    matched_quotes = look_up(
        numbered.where("NOT is_own"), sources, ["passage", "writer"], "inner"
    )
    scores = matched_quotes.groupBy("id", "level", "source").agg(
        F.sum("weight").alias("weight")
    )
    best_matches = last_per_key(
        scores.withColumn("nearness", -col("level")),
        ["id"],
        ["nearness", "weight", "source"],
    )
    return best_matches.select("id", col("source.id").alias("parent_id"))


def _add_thread_roots(parents: DataFrame) -> DataFrame:
    """Add each reply's thread root (``opening``) and ``depth`` by pointer doubling, in O(log(max depth)) passes."""
    replies = written(
        parents.selectExpr(
            "*", "parent_id AS opening", "1L AS depth", "false AS settled"
        )
    )
    while not (unresolved := replies.where("NOT settled")).isEmpty():
        ancestors = replies.select(
            col("id").alias("opening"),
            struct("opening", "depth", "settled").alias("above"),
        )
        updated = look_up(unresolved, ancestors, ["opening"]).selectExpr(
            "id",
            "parent_id",
            "nvl(above.opening, opening) AS opening",
            "depth + nvl(above.depth, 0) AS depth",
            "nvl(above.settled, true) AS settled",
        )
        replies = written(replies.where("settled").unionByName(updated))
    return replies.drop("settled")

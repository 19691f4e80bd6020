"""Chat formatting from event logs, with DataFrame functions only.

A conversation is stored as events: messages, streamed deltas, edits and
regenerations. The log is partitioned by conversation and message, sorted by
sequence and folded into final messages; these are rendered as training text with a
mask over what the assistant said.

Rendered turns::

    [INST] text [/INST]          user
    [INST:role] text [/INST]     any other role but the assistant, URL-encoded
    text</s>                     assistant

Control strings inside a text get a backslash after their first character, and
those that already have some get one more, so the text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSISTANT, USER = "assistant", "user"
CLOSE = "</s>"
CONTROL = r"([\[<])(\\*)(/?INST|/s>)"
ESCAPED = r"([\[<])\\(\\*)(/?INST|/s>)"
TURN = r"(?s)\[INST(?::[^\]]*)?\] .*? \[/INST\]|.*?</s>"
RESETS = ("message", "edit", "regenerate")


def escape(text: Column) -> Column:
    """The text with its control strings made harmless."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The reverse of :func:`escape`."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def fold_events(events: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """The final messages of an event log: the conversation, ``message``, ``role``, ``text``.

    Events have ``message`` (orders the messages of a conversation), ``seq``,
    ``kind``, ``role`` and ``text``. A ``message`` or ``edit`` sets the text, a
    ``regenerate`` discards it and starts anew, a ``delta`` adds to it; null
    texts count as empty and other kinds are ignored. The role is the last one
    given. Events with equal ``seq`` apply in the order delta, edit, message,
    regenerate. Grouping by message first spreads a long conversation over tasks.
    """
    known = events.where(F.col("kind").isin(*RESETS, "delta"))
    log = known.groupBy(conversation, "message").agg(
        F.sort_array(F.collect_list(F.struct("seq", "kind", "text"))).alias("log"),
        F.max_by("role", F.when(F.col("role").isNotNull(), F.struct("seq", "kind"))).alias("role"))
    place = F.array_max(F.transform("log", lambda e, i: F.when(e["kind"].isin(*RESETS), i + 1).otherwise(1)))
    rest = F.slice("log", place, F.size("log"))
    return log.select(conversation, "message", "role", F.array_join(F.transform(rest, lambda e: F.coalesce(e["text"], F.lit(""))), "").alias("text"))


def render(messages: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per conversation: its training text and the assistant's share of it.

    ``messages`` come from :func:`fold_events`; null roles and texts count as
    empty. Columns: the conversation, ``formatted``, and ``loss``, an array of
    ``start`` (from 0) and ``chars`` within the formatted text.
    """
    role, body = F.coalesce("role", F.lit("")), escape(F.coalesce("text", F.lit("")))
    answer = role == ASSISTANT
    opening = F.when(role == USER, F.lit("[INST] ")).otherwise(F.concat(F.lit("[INST:"), F.url_encode(role), F.lit("] ")))
    turn = F.when(answer, F.concat(body, F.lit(CLOSE))).otherwise(F.concat(opening, body, F.lit(" [/INST]")))
    order = Window.partitionBy(conversation).orderBy("message")
    turns = messages.select(conversation, "message", answer.alias("answer"), turn.alias("turn")).withColumn(
        "end", F.sum(F.length("turn")).over(order))
    span = F.struct((F.col("end") - F.length("turn")).alias("start"), (F.length("turn") - len(CLOSE)).cast("long").alias("chars"))
    whole = turns.groupBy(conversation).agg(F.sort_array(F.collect_list(F.struct(
        "message", "turn", F.when(F.col("answer"), span).alias("span")))).alias("turns"))
    return whole.select(conversation, F.array_join("turns.turn", "").alias("formatted"),
                        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""

    def parse(turn: Column) -> Column:
        opening = F.regexp_extract(turn, r"^\[INST(:[^\]]*)?\] ", 0)
        asked = opening != ""
        role = F.when(~asked, F.lit(ASSISTANT)).when(opening == "[INST] ", F.lit(USER)).otherwise(
            F.url_decode(F.regexp_extract(opening, r":([^\]]*)\]", 1)))
        skip, tail = F.length(opening), F.when(asked, F.lit(8)).otherwise(F.lit(len(CLOSE)))
        return F.struct(role.alias("role"), unescape(F.substring(turn, skip + 1, F.length(turn) - skip - tail)).alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0)), parse)


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, in order and unescaped."""
    wide = F.encode(formatted, "UTF-32")  # four bytes a character, so that a span is found without counting from the start
    part = lambda s: F.decode(F.substring(wide, (s["start"] * 4 + 1).cast("int"), (s["chars"] * 4).cast("int")), "UTF-32")
    return F.transform(loss, lambda s: unescape(part(s)))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe each by what is read back from its training text.

    ``conversations`` has ``conv_id``, ``turn``, ``role``, ``text``; every row is
    one message, in the order of ``turn`` (null last), ties by role and text.
    Null texts and roles count as empty; a null ``conv_id`` is a conversation of
    its own. Other columns are ignored.

    Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` (role, newline, text, newline of
    each turn), ``loss_chars``, ``loss_sha256``, ``formatted_chars``.
    """
    tie = F.row_number().over(Window.partitionBy("conv_id", "turn").orderBy("role", "text"))
    events = conversations.select(
        "conv_id", F.struct(F.col("turn").isNull().alias("unplaced"), "turn", tie.alias("tie")).alias("message"),
        F.lit(0).alias("seq"), F.lit("message").alias("kind"), "role", "text")
    chats = render(fold_events(events)).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(read_loss(F.col("formatted"), F.col("loss")), "").alias("said"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("said").cast("long").alias("loss_chars"), F.sha2("said", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))

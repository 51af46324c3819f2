"""Chats from event logs: fold each conversation's events into final messages, then render them for training.

A log holds one row per event: ``conversation``, ``message`` (its place in the
conversation), ``seq`` (order of events), ``kind``, ``role`` and ``text``:

* ``delta`` appends its text to the message;
* ``edit`` replaces the message's text so far;
* ``regenerate`` drops the message's text so far; what follows is a new attempt.

The template is ``<|im_start|>role<|im_sep|>text<|im_end|>`` for each message.
Control strings inside roles and texts get a backslash after their first
character (one more where there are some), so they stay inert, and taking one
away restores the text. Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: What follows the first character of the control strings of common chat templates.
_CONTROL = r"(\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>)"


def escape(text):
    """The text with every control string made inert."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1$2\\$3")


def unescape(text):
    """The text as it was before :func:`escape`."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", r"$1$2$3")


def final_messages(events: DataFrame) -> DataFrame:
    """One row per message of each conversation: conversation, message, role, text after all of its events.

    The role is that of the message's first event that has one. Null texts add
    nothing. Events of a message with the same ``seq`` apply in the order of kind and text.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")
    grouped = events.groupBy("conversation", "message").agg(F.sort_array(F.collect_list(event)).alias("events"))
    # The fold keeps what comes after the last event that starts the text anew.
    resets = F.transform("events", lambda e, i: F.when(e["kind"].isin("edit", "regenerate"), i + 1).otherwise(1))
    live = F.slice("events", F.array_max(resets), F.size("events"))
    texts = F.transform(live, lambda e: F.when(e["kind"] == "regenerate", "").otherwise(e["text"]))
    role = F.element_at(F.filter(F.transform("events", lambda e: e["role"]), lambda r: r.isNotNull()), 1)
    first = F.when(F.exists("events", lambda e: e["role"].isNotNull()), role).otherwise("")
    return grouped.select("conversation", "message", first.alias("role"), F.array_join(texts, "").alias("text"))


def render_chats(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: conversation, formatted (the whole text) and parts.

    ``parts`` cuts ``formatted`` into pieces in order, each with ``train``: whether
    the loss counts it. Only the texts of ``trained_role`` are trained on, without marks.
    """
    piece = lambda text, train: F.struct(text.alias("text"), train.alias("train"))
    rendered = messages.select(
        "conversation",
        F.struct(
            "message",
            F.array(
                piece(F.concat(F.lit(START), escape("role"), F.lit(SEP)), F.lit(False)),
                piece(escape("text"), F.col("role") == trained_role),
                piece(F.lit(END), F.lit(False)),
            ).alias("parts"),
        ).alias("turn"),
    )
    chats = rendered.groupBy("conversation").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    parts = F.flatten(F.transform("turns", lambda t: t["parts"]))
    return chats.select("conversation", parts.alias("parts")).select(
        "conversation", F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("formatted"), "parts"
    )


def format_chats(events: DataFrame) -> DataFrame:
    """The rendered conversations of an event log (see :func:`render_chats`)."""
    return render_chats(final_messages(events))


def parse_chat(formatted):
    """The messages of a formatted conversation: an array of structs of role and text."""
    turns = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, i: i > 0)
    return F.transform(
        turns,
        lambda t: F.struct(
            unescape(F.substring_index(t, SEP, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(t, END, 1), SEP, -1)).alias("text"),
        ),
    )


def chat_digests(chats: DataFrame) -> DataFrame:
    """Digests read back from rendered conversations, to compare them with their source.

    conv_id; n_turns; turns_sha256 over role, line feed, text, line feed of each
    turn; loss_chars and loss_sha256 of the trained text, unescaped; formatted_chars.
    """
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.transform(F.filter("parts", lambda p: p["train"]), lambda p: unescape(p["text"]))
    read = chats.select("conversation", "formatted", parse_chat("formatted").alias("turns"), F.array_join(trained, "").alias("loss"))
    return read.select(
        F.col("conversation").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

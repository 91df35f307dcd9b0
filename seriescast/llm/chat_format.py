"""Chat transcripts as training text with a loss mask, from a declarative template.

Everything is column expressions: a state machine over the roles checks the
order of turns, each turn becomes three text segments, and only the middle one
of trained roles is under the loss. Reserved strings inside texts are escaped,
so the transcript can be read back from the formatted text alone.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written: ``open``, role, ``after_role``, text, ``close``.

    ``follows`` names the roles that may come after each role ("" is the start);
    ``trained`` the roles whose texts the model learns to write; ``reserved``
    further strings that texts may not contain, each beginning with a character
    of :data:`CODES`.
    """

    open: str = "<s>"
    after_role: str = "\n"
    close: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )


#: An escaped string has its first character replaced by a backslash and a letter.
CODES = {"<": "l", "[": "b", "\n": "n"}


def escape(text: Column, strings: tuple[str, ...]) -> Column:
    """``text`` without any of ``strings``; :func:`unescape` undoes it."""
    out = F.replace(text, F.lit("\\"), F.lit("\\e"))
    for string in strings:
        out = F.replace(out, F.lit(string), F.lit("\\" + CODES[string[0]] + string[1:]))
    return out


def unescape(text: Column) -> Column:
    for plain, code in [*CODES.items(), ("\\", "e")]:
        text = F.replace(text, F.lit("\\" + code), F.lit(plain))
    return text


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id``, ``segments`` (array of ``text`` and ``loss``),
    ``formatted`` (the segments end to end), ``valid_order`` and
    ``first_invalid`` (position, from 1, of the first turn out of order, or
    null). Conversations out of order are formatted all the same. Null roles
    and texts count as empty; rows with the same turn number, repeated ones
    too, are all kept, in order of role and text.
    """
    blank = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", blank("role"), blank("text")))).alias("turns"))
    strings = (template.open, template.close, *template.reserved)

    def written(turn: Column) -> Column:
        segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        head = F.concat(F.lit(template.open), escape(turn["role"], (*strings, template.after_role)), F.lit(template.after_role))
        return F.array(
            segment(head, F.lit(False)),
            segment(escape(turn["text"], strings), turn["role"].isin(*template.trained)),
            segment(F.lit(template.close), F.lit(False)),
        )

    allowed = F.array(*[F.struct(F.lit(a).alias("from"), F.lit(b).alias("to")) for a, after in template.follows.items() for b in after])
    start = F.struct(F.lit("").alias("role"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("first_invalid"))

    def step(state: Column, turn: Column) -> Column:
        at = state["at"] + 1
        fits = F.array_contains(allowed, F.struct(state["role"].alias("from"), turn["role"].alias("to")))
        return F.struct(turn["role"].alias("role"), at.alias("at"), F.coalesce(state["first_invalid"], F.when(~fits, at)).alias("first_invalid"))

    segments = chats.select(
        "conv_id",
        F.flatten(F.transform("turns", written)).alias("segments"),
        F.aggregate("turns", start, step, lambda state: state["first_invalid"]).alias("first_invalid"),
    )
    formatted = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    return segments.select("conv_id", "segments", formatted.alias("formatted"), F.col("first_invalid").isNull().alias("valid_order"), "first_invalid")


def read_back(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``formatted`` with ``roles`` and ``texts`` recovered from the formatted text, and ``loss_text`` from the mask."""
    quote = lambda s: "\\Q" + s + "\\E"
    pattern = F.lit(f"(?s){quote(template.open)}(.*?){quote(template.after_role)}(.*?){quote(template.close)}")
    loss = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return formatted.select(
        "*",
        F.transform(F.regexp_extract_all("formatted", pattern, F.lit(1)), unescape).alias("roles"),
        F.transform(F.regexp_extract_all("formatted", pattern, F.lit(2)), unescape).alias("texts"),
        F.array_join(loss, "").alias("loss_text"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return lengths and digests of what was read."""
    lines = F.transform(F.arrays_zip("roles", "texts"), lambda t: F.concat(t["roles"], F.lit("\n"), t["texts"], F.lit("\n")))
    return read_back(format_chats(turns)).select(
        "conv_id",
        F.size("texts").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid_order",
        "first_invalid",
    )

"""Chat formatting: a state machine checks turn order, a template makes text segments."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """What stands round each turn, and which roles are learnt from.

    ``{role}`` in ``opening`` is the turn's role. Control strings inside roles and texts are
    escaped by a backslash after their first character; those that already hold backslashes
    there get one more, so the original can be read back. Control strings must begin with a
    character that doesn't occur in the rest of them."""

    opening: str = "<|turn:{role}|>\n"
    closing: str = "<|end|>\n"
    control: tuple[str, ...] = ("<|", "</s>", "<s>", "[INST]", "[/INST]")
    loss_roles: tuple[str, ...] = ("assistant",)
    #: Allowed next roles by state; a state is the last role, or ``start``.
    turns: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


def _quoted(s: str) -> str:
    return "".join(c if c.isalnum() else "\\" + c for c in s)


def escape(text: Column, template: Template) -> Column:
    spots = "|".join(rf"(?<={_quoted(c[0])})(?=\\*{_quoted(c[1:])})" for c in template.control)
    return F.regexp_replace(text, spots, r"\\")


def unescape(text: Column, template: Template) -> Column:
    spots = "|".join(rf"(?<={_quoted(c[0])})\\(?=\\*{_quoted(c[1:])})" for c in template.control)
    return F.regexp_replace(text, spots, "")


def format_chats(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation: ``conv_id, segments, valid_order``.

    ``turns`` has ``conv_id, turn, role, text``. A segment is ``text, loss``: the template's
    opening, the escaped text with its loss flag, the closing. Turns go by number, then role
    and text; null roles and texts are empty. Conversations with turns out of order are kept
    and have ``valid_order`` false. A null ``conv_id`` is a conversation of its own."""
    def value(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    rows = turns.select("conv_id", F.struct(F.col("turn"), value("role").alias("role"), value("text").alias("text")).alias("t"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    before, after = template.opening.split("{role}")

    def segments(t: Column) -> Column:
        role = escape(t["role"], template)
        def part(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(part(F.concat(F.lit(before), role, F.lit(after)), F.lit(False)),
                       part(escape(t["text"], template), t["role"].isin(*template.loss_roles)),
                       part(F.lit(template.closing), F.lit(False)))

    # The machine: the state is the last role while the order holds, then null for good.
    allowed = [F.concat(F.lit(state), F.lit(">"), F.lit(role)) for state, roles in template.turns.items() for role in roles]
    end = F.aggregate("turns", F.lit("start"), lambda state, t: F.when(
        F.concat(state, F.lit(">"), t["role"]).isin(*allowed), t["role"]))
    return chats.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
                        end.isNotNull().alias("valid_order"))


def formatted(segments: Column) -> Column:
    """The text a model is trained on."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column, template: Template = Template()) -> Column:
    """Turns ``role, text`` read back from a formatted text."""
    before, after = template.opening.split("{role}")
    parts = F.split(text, _quoted(template.closing))

    def turn(part: Column) -> Column:
        role = F.substring_index(part, after, 1)
        rest = F.substring(part, F.length(role) + len(after) + 1, F.length(part))
        return F.struct(unescape(F.substring(role, F.lit(len(before) + 1), F.length(role)), template).alias("role"),
                        unescape(rest, template).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def read_learnt(segments: Column, template: Template = Template()) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"], template)), "")


def chat_digests(chats: DataFrame, template: Template = Template()) -> DataFrame:
    """Counts and digests read back from formatted conversations: ``conv_id, n_turns,
    turns_sha256`` (role, line feed, text, line feed per turn), ``loss_chars, loss_sha256``
    (text under the loss mask), ``formatted_chars, valid_order``."""
    rows = chats.select("conv_id", "valid_order", formatted(F.col("segments")).alias("full"),
                        read_learnt(F.col("segments"), template).alias("learnt"))
    rows = rows.withColumn("turns", read_turns(F.col("full"), template))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                       F.length("full").cast("long").alias("formatted_chars"), "valid_order")

"""Chat records of any known layout as canonical turns and training text.

A record's layout is told by its fingerprint, a hash of the sorted paths of its
nested fields.  Each fingerprint selects a declarative mapping, which says
where roles and texts are found.  The canonical turns of a conversation are then
joined by a template that marks turns and escapes its own control strings, with
a loss mask over the assistant's texts.  Built-in SQL functions only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.llm.common import let

HEADER, HEADER_END, TURN_END = "### ", ": ", "</turn>\n"
#: What stands for a control string inside roles and texts; the backslash goes first.
ESCAPES = (("\\", "\\s"), ("###", "\\h"), ("</turn>", "\\t"))
LEARNED_ROLE = "assistant"


@dataclass(frozen=True)
class Layout:
    """Where a layout keeps its turns.

    ``fields`` are the paths every record of the layout has, ``[]`` marking a
    list.  ``turns`` is a list of messages with ``role`` and ``text`` fields;
    without it, ``single`` gives (role field or fixed role in quotes, text
    field) pairs of a flat record, in order.
    """

    fields: tuple[str, ...]
    turns: str | None = None
    role: str = "role"
    text: str = "content"
    single: tuple[tuple[str, str], ...] = ()


LAYOUTS = (
    Layout(("role", "text"), single=(("role", "text"),)),
    Layout(("content", "role"), single=(("role", "content"),)),
    Layout(("messages", "messages[].content", "messages[].role"), "messages"),
    Layout(("conversations", "conversations[].from", "conversations[].value"), "conversations",
           "from", "value"),
    Layout(("completion", "prompt"), single=(("'user'", "prompt"), ("'assistant'", "completion"))),
    Layout(("prompt", "response"), single=(("'user'", "prompt"), ("'assistant'", "response"))),
    Layout(("instruction", "output"),
           single=(("'user'", "instruction"), ("'assistant'", "output"))),
    Layout(("input", "instruction", "output"),
           single=(("'system'", "instruction"), ("'user'", "input"), ("'assistant'", "output"))),
)
#: Other names of the canonical roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(record: Column) -> Column:
    """Sorted paths of the fields of a JSON object, two levels deep; null if it is none.

    Only real lists have inner fields; a text that reads like a list has none.
    """
    fields = F.from_json(record, "map<string,string>")

    def below(name: Column, value: Column) -> Column:
        # As a string, a list looks like a text; only a list has elements to select.
        items = F.call_function("get_json_object", record, F.concat(
            F.lit("$['"), name, F.lit("'][*]")))
        elements = F.from_json(value, "array<map<string,string>>")
        keys = F.flatten(F.transform(elements, lambda e: F.coalesce(
            F.map_keys(e), F.array().cast("array<string>"))))
        inner = F.when(value.rlike(r"^\s*\[") & items.isNotNull(), F.transform(
            keys, lambda k: F.concat(name, F.lit("[]."), k)))
        return F.concat(F.array(name), F.coalesce(inner, F.array().cast("array<string>")))

    return let(fields, lambda f: F.array_sort(F.array_distinct(F.flatten(F.transform(
        F.map_entries(f), lambda e: below(e["key"], e["value"]))))))


def layout_fingerprint(paths: Column) -> Column:
    """Hash of sorted field paths."""
    return F.sha2(F.array_join(paths, "\n"), 256)


def _turns(record: Column, layout: Layout) -> Column:
    """array<struct<role, text>> of a record that has this layout."""
    if layout.turns:
        schema = f"`{layout.turns}` array<struct<`{layout.role}`: string, `{layout.text}`: string>>"
        return F.transform(F.from_json(record, schema)[layout.turns], lambda m: F.struct(
            m[layout.role].alias("role"), m[layout.text].alias("text")))
    names = {n for pair in layout.single for n in pair if not n.startswith("'")}
    schema = ", ".join(f"`{n}` string" for n in sorted(names))
    return let(F.from_json(record, schema), lambda r: F.array(*(F.struct(
        (F.lit(role.strip("'")) if role.startswith("'") else r[role]).alias("role"),
        r[text].alias("text")) for role, text in layout.single)))


def with_turns(df: DataFrame, record: str = "record",
               layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``df`` with ``layout`` (its fingerprint) and ``turns`` of the JSON column ``record``.

    Roles get their canonical names, or '' if null; a null text becomes ''.
    Fields that no layout names are ignored.  A record of an unknown layout, or
    one that is not a JSON object, keeps its row with null turns.  Columns with these names are replaced.
    """
    # Fields that no layout names, such as an id beside the messages, don't matter.
    named = sorted({f for layout in layouts for f in layout.fields})
    marked = df.withColumn("layout", layout_fingerprint(F.filter(
        field_paths(F.col(record)), lambda path: path.isin(named))))
    turns = None
    for layout in layouts:
        known = F.col("layout") == layout_fingerprint(
            F.array(*(F.lit(f) for f in sorted(layout.fields))))
        found = _turns(F.col(record), layout)
        turns = F.when(known, found) if turns is None else turns.when(known, found)
    names = F.create_map(*(F.lit(x) for pair in ROLE_NAMES.items() for x in pair))
    return marked.withColumn("turns", F.transform(turns, lambda t: F.struct(
        F.coalesce(names[t["role"]], t["role"], F.lit("")).alias("role"),
        F.coalesce(t["text"], F.lit("")).alias("text"))))


def unknown_records(df: DataFrame, record: str = "record",
                    layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """The rows of ``df`` whose record has no known layout, and so gives no turns."""
    return with_turns(df, record, layouts).where("turns IS NULL").select(*df.columns)


def escape(text: Column) -> Column:
    """``text`` without control strings; ``unescape`` gives it back."""
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for plain, code in ESCAPES[::-1]:
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def format_turns(turns: Column) -> Column:
    """array<struct<text, loss>>: joined, the texts are the training text.

    ``loss`` marks the parts to learn from: the assistant's texts, without
    headers and end marks.  A colon in a role is escaped too.
    """
    def parts(t: Column) -> Column:
        role = F.replace(escape(t["role"]), F.lit(":"), F.lit("\\c"))
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(part(F.concat(F.lit(HEADER), role, F.lit(HEADER_END)), F.lit(False)),
                       part(escape(t["text"]), t["role"] == LEARNED_ROLE),
                       part(F.lit(TURN_END), F.lit(False)))

    return F.flatten(F.transform(turns, parts))


def joined(parts: Column) -> Column:
    """The training text of formatted parts."""
    return F.array_join(F.transform(parts, lambda p: p["text"]), "")


def learned_text(parts: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(parts, lambda p: p["loss"]),
                                    lambda p: unescape(p["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a training text: the reverse of ``format_turns`` and ``joined``."""
    def turn(chunk: Column) -> Column:
        role = F.substring_index(chunk, HEADER_END, 1)
        text = F.substr(chunk, F.char_length(role) + F.lit(len(HEADER_END) + 1))
        name = F.replace(F.substr(role, F.lit(len(HEADER) + 1)), F.lit("\\c"), F.lit(":"))
        return F.struct(unescape(name).alias("role"), unescape(text).alias("text"))

    chunks = F.split(formatted, TURN_END)
    return let(chunks, lambda c: F.transform(F.slice(c, 1, F.size(c) - 1), turn))


def format_conversations(df: DataFrame, key: str = "conv_id", order: str = "turn",
                         record: str = "record") -> DataFrame:
    """(key, parts, formatted) of each conversation, its records put in order.

    Equal places in the order are settled by role and text, so repeated rows
    give repeated turns.  Records of unknown layouts add none; ``unknown_records``
    finds them.  A conversation becomes one text, so it has to fit in one row.
    """
    placed = with_turns(df.select(key, order, record), record).select(
        key, F.struct(F.col(order).alias("at"), F.coalesce(
            "turns", F.array().cast("array<struct<role:string,text:string>>")).alias("turns")
        ).alias("piece"))
    turns = F.flatten(F.transform(F.sort_array(F.collect_list("piece")), lambda p: p["turns"]))
    parts = placed.groupBy(key).agg(turns.alias("turns")).select(
        key, F.inline(F.array(F.struct(format_turns(F.col("turns")).alias("parts")))))
    return parts.withColumn("formatted", joined(F.col("parts")))


def formatted_digests(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """Counts and SHA-256 digests of turns and learned text, read back from the output."""
    read = formatted.select(key, "formatted", F.inline(F.array(F.struct(
        read_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("parts")).alias("learned")))))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        key, F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))

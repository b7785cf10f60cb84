"""Format chat records of any known layout as marked-up training text.

A record is a JSON object. The hashes of its nested field paths select a declarative layout
that says where its turns are, so prompt, instruction and message files can be mixed in one
table. A layout asks only for the paths it reads; other fields may stand beside them. Turns are written between control strings; control strings inside a role or a text
are escaped, so the written text can be parsed back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|br|>"
TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns: in a list of objects (``items``), or in ``fields``.

    Each of ``fields`` is a role and the paths that make up its text, joined by blank lines where not empty.
    """

    name: str
    fields: tuple[tuple[str, ...], ...] = ()
    items: str = ""
    role: str = "role"
    text: str = "content"
    roles: tuple[tuple[str, str], ...] = ()

    @property
    def paths(self) -> tuple[str, ...]:
        """The paths that a record in this layout must have."""
        return (self.items,) if self.items else tuple(path for _, *paths in self.fields for path in paths)


#: The first layout whose paths a record has is taken, so those with more paths stand first.
LAYOUTS = (
    Layout("messages", items="messages"),
    Layout("shared", items="conversations", role="from", text="value", roles=(("human", "user"), ("gpt", "assistant"))),
    Layout("system_instruction_input", (("system", "system"), ("user", "instruction", "input"), ("assistant", "output"))),
    Layout("system_instruction", (("system", "system"), ("user", "instruction"), ("assistant", "output"))),
    Layout("instruction_input", (("user", "instruction", "input"), ("assistant", "output"))),
    Layout("instruction", (("user", "instruction"), ("assistant", "output"))),
    Layout("system_prompt", (("system", "system"), ("user", "prompt"), ("assistant", "completion"))),
    Layout("prompt", (("user", "prompt"), ("assistant", "completion"))),
    Layout("system_response", (("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Layout("response", (("user", "prompt"), ("assistant", "response"))),
)


def path_hashes(record: Column, lists: tuple[str, ...]) -> Column:
    """Hashes of a variant's field names, and of ``list[].name`` for the fields that objects in ``lists`` have."""
    none = F.array().cast("array<string>")
    names = [F.coalesce(F.map_keys(F.try_variant_get(record, "$", "map<string,variant>")), none)]
    for field in lists:
        items = F.try_variant_get(record, f"$.{field}", "array<map<string,variant>>")
        inner = F.array_distinct(F.flatten(F.transform(items, F.map_keys)))
        names.append(F.coalesce(F.transform(inner, lambda name: F.concat(F.lit(f"{field}[]."), name)), none))
    return F.transform(F.concat(*names), lambda name: F.xxhash64(name))


def matches(record: Column, hashes: Column, layout: Layout) -> Column:
    """Whether a variant with these path hashes is in ``layout``; a list of turns may be empty."""
    has = lambda path: F.array_contains(hashes, F.xxhash64(F.lit(path)))
    found = F.lit(True)
    for path in layout.paths:
        found = found & has(path)
    if not layout.items:
        return found
    empty = F.size(F.try_variant_get(record, f"$.{layout.items}", "array<variant>")) == 0
    return found & (has(f"{layout.items}[].{layout.role}") & has(f"{layout.items}[].{layout.text}") | F.coalesce(empty, F.lit(False)))


def canonical_turns(record: Column, layout: Layout) -> Column:
    """The turns of a variant in ``layout``; null roles and texts are empty."""
    get = lambda path: F.coalesce(F.try_variant_get(record, f"$.{path}", "string"), F.lit(""))
    if layout.fields:
        joined = lambda paths: F.array_join(F.filter(F.array(*[get(p) for p in paths]), lambda part: part != ""), "\n\n")
        return F.array(*[F.struct(F.lit(role).alias("role"), joined(paths).alias("text")) for role, *paths in layout.fields])
    items = F.try_variant_get(record, f"$.{layout.items}", f"array<struct<`{layout.role}`:string,`{layout.text}`:string>>")

    def turn(item: Column) -> Column:
        role = F.coalesce(item[layout.role], F.lit(""))
        for theirs, ours in layout.roles:
            role = F.when(item[layout.role] == theirs, ours).otherwise(role)
        return F.struct(role.alias("role"), F.coalesce(item[layout.text], F.lit("")).alias("text"))

    return F.transform(items, turn)


def escape(text: Column) -> Column:
    """``text`` without ``<|``: one tilde is added between a ``<``, any tildes and a ``|``."""
    return F.regexp_replace(text, r"<(~*)\|", "<~$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<~(~*)\|", "<$1|")


def format_chats(records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` with ``layout``, ``formatted`` and ``loss`` added.

    ``loss`` has a ``skip`` and a ``take`` for each turn: of the turn's code points in ``formatted``,
    those to pass over and those that bear loss, the escaped text of an assistant. Records that are
    null, no JSON objects or of unknown layout stay, with nulls in the three columns. Equal rows get
    equal results; columns of the same names are replaced.
    """
    parsed = records.withColumn("__parsed", F.try_parse_json(F.col(f"`{record}`")))
    parsed = parsed.withColumn("__paths", path_hashes(F.col("__parsed"), tuple(x.items for x in layouts if x.items)))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for layout in reversed(layouts):
        name = F.when(matches(F.col("__parsed"), F.col("__paths"), layout), layout.name).otherwise(name)
        turns = F.when(F.col("layout") == layout.name, canonical_turns(F.col("__parsed"), layout).cast(TURNS)).otherwise(turns)
    out = parsed.withColumn("layout", name).withColumn("__turns", turns)
    head = lambda t: F.concat(F.lit(START), F.replace(escape(t["role"]), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))
    written = F.transform("__turns", lambda t: F.concat(head(t), escape(t["text"]), F.lit(END)))
    loss = F.transform("__turns", lambda t: F.struct(
        F.char_length(head(t)).alias("skip"),
        F.when(t["role"] == "assistant", F.char_length(escape(t["text"]))).otherwise(0).alias("take")))
    return out.withColumn("formatted", F.array_join(written, "")).withColumn("loss", loss).drop("__parsed", "__paths", "__turns")


def read_turns(formatted: Column) -> Column:
    """The turns that ``formatted`` holds, unescaped."""
    chunks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda c: c != "")
    role = lambda c: F.substring_index(F.substr(c, F.lit(len(START) + 1)), "\n", 1)
    return F.transform(chunks, lambda c: F.struct(
        unescape(F.replace(role(c), F.lit(BREAK), F.lit("\n"))).alias("role"),
        unescape(F.substr(c, F.char_length(role(c)) + len(START) + 2)).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """The unescaped texts under the loss mask, in order."""
    chunks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda c: c != "")
    return F.transform(F.filter(F.arrays_zip(chunks.alias("chunk"), loss.alias("mask")), lambda z: z["mask"]["take"] > 0),
                       lambda z: unescape(F.substr(z["chunk"], z["mask"]["skip"] + 1, z["mask"]["take"])))

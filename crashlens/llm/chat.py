"""Bring chats of different layouts into canonical turns and one training text per chat.

A table's layout is known by its fingerprint: a hash of the nested field paths that a layout needs.
The fingerprint selects a declarative mapping, which states where conversation, order, role and
text of the turns are found. Extra columns don't change a fingerprint.

The training text marks turns with control strings that all begin with ``<|``. Where a text or role
has ``<|`` itself, a backslash goes between the two characters (one more, where there are some
already), so control strings can't be forged and the change can be undone. The text to learn from
stands between ``<|learn|>`` and ``<|end|>``: this is the loss mask.

Everything here is DataFrame functions.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN, CONTEXT, LEARN, END = "<|turn|>", "<|text|>", "<|learn|>", "<|end|>"

#: Turns of a hot chat are rendered in blocks of so many turn numbers before the chat is put together.
BLOCK_TURNS = 256

#: Names of roles where a layout has its own, and the canonical ones.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Layout:
    """Where the turns of a chat table are.

    ``paths`` are the nested fields that the layout needs. ``turns`` is an expression for an array
    of (turn, role, text) per row, in which ``conversation`` names the key.
    """

    name: str
    paths: tuple[str, ...]
    conversation: str
    turns: str
    rename_roles: bool = False


LAYOUTS = (
    Layout("rows by turn", ("conv_id", "role", "text", "turn"), "conv_id", "array(struct(turn, role, text))"),
    Layout(
        "messages",
        ("conv_id", "messages[].content", "messages[].role"),
        "conv_id",
        "transform(messages, (m, i) -> struct(i, m.role, m.content))",
    ),
    Layout(
        "from and value",
        ("conv_id", "conversations[].from", "conversations[].value"),
        "conv_id",
        "transform(conversations, (m, i) -> struct(i, m.`from`, m.value))",
        rename_roles=True,
    ),
    Layout(
        "instruction with input",
        ("conv_id", "input", "instruction", "output"),
        "conv_id",
        "array(struct(0 turn, 'user' role, concat_ws('\\n\\n', instruction, nullif(input, '')) text), "
        "struct(1 turn, 'assistant' role, output text))",
    ),
    Layout(
        "prompt and response",
        ("conv_id", "prompt", "response"),
        "conv_id",
        "array(struct(0 turn, 'user' role, prompt text), struct(1 turn, 'assistant' role, response text))",
    ),
)


def field_paths(kind: T.DataType, prefix: str = "") -> set[str]:
    """Paths of all leaf fields of a schema; ``[]`` stands for the elements of an array."""
    if isinstance(kind, T.StructType):
        return {p for f in kind.fields for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)}
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    return {prefix}


def fingerprint(paths: set[str] | tuple[str, ...]) -> str:
    """Hash of a set of field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def layout_of(schema: T.StructType, layouts: tuple[Layout, ...] = LAYOUTS) -> Layout:
    """The first layout whose fingerprint the schema has, extra fields left out."""
    found = field_paths(schema)
    for layout in layouts:
        if fingerprint(found & set(layout.paths)) == fingerprint(layout.paths):
            return layout
    raise ValueError(f"no chat layout has the fields {sorted(found)}")


def canonical_turns(chats: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """One row per turn: ``conv_id``, ``turn``, ``role``, ``text``, from any known layout.

    NULL roles and texts become empty; a chat whose turns are NULL or empty has no rows.
    """
    layout = layout_of(chats.schema, layouts)
    rows = chats.select(F.col(layout.conversation).alias("conv_id"), F.explode(F.expr(layout.turns)).alias("t"))
    # fields by place: expressions name them as they like
    turn, role, text = (F.col("t").getField(f.name) for f in rows.schema["t"].dataType.fields)
    role = F.coalesce(role.cast("string"), F.lit(""))
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    return rows.select(
        "conv_id",
        turn.cast("long").alias("turn"),
        (F.coalesce(names[role], role) if layout.rename_roles else role).alias("role"),
        F.coalesce(text.cast("string"), F.lit("")).alias("text"),
    )


def escape(text: Column) -> Column:
    """Make ``<|`` in a text harmless, reversibly."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_chats(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per chat: ``conv_id`` and its training text ``formatted``.

    ``turns`` are canonical turns. They are put in order of turn, role and text, so ties and repeated
    rows stay and give the same text each time; NULL turn numbers come first. An empty table gives an
    empty table. Blocks of turns are joined first, so that a very long chat is not sorted in one task.
    """
    opening = F.when(F.col("role") == learn_from, LEARN).otherwise(CONTEXT)
    piece = F.concat(F.lit(TURN), escape(F.col("role")), opening, escape(F.col("text")), F.lit(END))
    block = F.floor(F.col("turn") / BLOCK_TURNS)

    def joined(*order: str) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(*order, "piece"))), lambda x: x.piece), "")

    # NULLs sort last inside structs, so a flag puts them first
    return (
        turns.select("conv_id", "turn", "role", "text", piece.alias("piece"), block.alias("block"))
        .withColumn("known", F.col("turn").isNotNull())
        .groupBy("conv_id", "known", "block")
        .agg(joined("turn", "role", "text").alias("piece"))
        .groupBy("conv_id")
        .agg(joined("known", "block").alias("formatted"))
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a training text: an array of (role, learned, text), as they were before."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>"), lambda x: x != "")

    def turn(piece: Column) -> Column:
        parts = F.split(piece, r"<\|(turn|text|learn)\|>")
        learned = F.contains(piece, F.lit(LEARN))
        return F.struct(
            unescape(parts[1]).alias("role"), learned.alias("learned"), unescape(parts[2]).alias("text")
        )

    return F.transform(pieces, turn)


def chat_digests(chats: DataFrame) -> DataFrame:
    """Format chats and describe each from its training text alone.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, newline, text, newline of each turn),
    ``loss_chars`` and ``loss_sha256`` (length and hash of the text to learn from, unescaped),
    ``formatted_chars`` and ``formatted``.
    """
    learned = F.array_join(F.transform(F.filter("turns", lambda t: t.learned), lambda t: t.text), "")
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return (
        format_chats(canonical_turns(chats))
        .withColumn("turns", read_turns(F.col("formatted")))
        .withColumn("learned", learned)
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(turns, 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
            "formatted",
        )
    )

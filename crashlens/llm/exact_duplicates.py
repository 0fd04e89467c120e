"""Find texts that are equal but for white space, without bringing many copies into one task.

Copies are combined in three stages, and each compares whole contents, so that no digest can confuse two texts:

1. Each task merges the copies among the texts that it holds.
2. What is left meets by digest. The few digests that many tasks still hold are salted: their texts are spread
   over ``SALTS`` groups, and each group is merged on its own.
3. The winners of salted groups are merged once more, which is at most ``SALTS`` rows for each text.

Members travel with their group as a list of ids, so the result needs no join with the documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.frames import stored

#: A task merges texts of about this many bytes at a time.
LOCAL_BYTES = 32 << 20
#: A digest is salted when it has over this share of all groups, so at most 20,000 digests are.
SALTED_SHARE = 1 / 20_000
SALTS = 256

WHITE_SPACE = b" \t\n\v\f\r"

_GROUPS = "home long, digest binary, content binary, n_chars long, doc_ids array<long>"


def _merge_held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of equal contents among the texts of a task; the text that stays comes first in each."""
    home = TaskContext.get().partitionId() << 32
    held: dict[bytes, list[tuple]] = {}
    size = 0

    def groups() -> pa.RecordBatch:
        members = [sorted(m) for m in held.values()]
        columns = [
            pa.array(range(home, home + len(held)), pa.int64()),
            pa.array([hashlib.sha256(c).digest() for c in held], pa.binary()),
            pa.array(held, pa.binary()),
            pa.array([-m[0][0] for m in members], pa.int64()),
            pa.array([[None if missing else i for _, missing, i in m] for m in members], pa.list_(pa.int64())),
        ]
        return pa.RecordBatch.from_arrays(columns, ["home", "digest", "content", "n_chars", "doc_ids"])

    for batch in batches:
        for doc_id, text, n_chars in zip(*(batch.column(c) for c in ("doc_id", "text", "n_chars")), strict=True):
            content = text.as_py().translate(None, WHITE_SPACE)
            doc_id = doc_id.as_py()
            if content not in held:
                held[content] = []
                size += len(content)
            held[content].append((-n_chars.as_py(), doc_id is None, doc_id or 0))
            if size > LOCAL_BYTES:
                yield groups()
                home, size, held = home + len(held), 0, {}
    if held:
        yield groups()


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """The group of equal texts that each document belongs to, one row per input row.

    Texts are equal when they are identical without ASCII white space; NULL counts as empty. Of equal texts, the one
    with the most characters stays, then the one with the smallest ``doc_id`` (a missing id comes last), then any one
    of the repeated rows. Returns ``doc_id``, ``keep_id`` (the document that stays), ``group_size`` (rows), ``kept``
    (true for exactly one row of each group) and ``digest`` (SHA-256 of the text without white space). Columns other
    than ``doc_id`` and ``text`` are ignored. An empty table gives an empty table.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select(
        F.col("doc_id").cast("long"), text.cast("binary").alias("text"), F.length(text).cast("long").alias("n_chars")
    )
    groups = stored(texts.mapInArrow(_merge_held, _GROUPS), "local-copies")

    least = groups.count() * SALTED_SHARE
    frequent = groups.groupBy("digest").agg(F.count("*").alias("n")).where(F.col("n") > least)
    salt = F.when(F.col("n").isNotNull(), F.pmod(F.xxhash64("home"), F.lit(SALTS))).otherwise(-1)
    keep = F.element_at("doc_ids", 1)
    groups = groups.join(F.broadcast(frequent), "digest", "left").select(
        "digest",
        "content",
        salt.alias("salt"),
        "doc_ids",
        "home",
        F.struct((-F.col("n_chars")).alias("order"), keep.isNull().alias("missing"), keep.alias("id"), "home").alias("best"),
        F.size("doc_ids").cast("long").alias("rows"),
    )

    def merged(found: DataFrame, *keys: str) -> DataFrame:
        equal = Window.partitionBy(*keys, "content")
        return found.withColumn("best", F.min("best").over(equal)).withColumn("rows", F.sum("rows").over(equal))

    wins = (F.col("salt") >= 0) & (F.col("best.home") == F.col("home"))
    salted = merged(groups, "digest", "salt").withColumn("content", F.when(wins, F.col("content"))).drop("salt")
    salted = stored(salted, "salted-copies")
    winners = merged(salted.where("content is not null"), "digest")
    winners = winners.select("home", F.col("best").alias("best_of_all"), F.col("rows").alias("all_rows"))

    best = F.coalesce("best_of_all", "best")
    return (
        salted.withColumn("winner", F.col("best.home"))
        .join(winners.withColumnRenamed("home", "winner"), "winner", "left")
        .select("home", "digest", best.alias("best"), F.coalesce("all_rows", "rows").alias("rows"), F.posexplode("doc_ids"))
        .select(
            F.col("col").alias("doc_id"),
            F.col("best.id").alias("keep_id"),
            F.col("rows").alias("group_size"),
            ((F.col("pos") == 0) & (F.col("home") == F.col("best.home"))).alias("kept"),
            "digest",
        )
    )

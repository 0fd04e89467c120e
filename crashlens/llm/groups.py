"""Work on sorted groups inside tasks, and join linked rows into groups across tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.frames import stored


def whole_groups(
    batches: Iterator[pa.RecordBatch], key: str, most: int | None = None
) -> Iterator[tuple[pa.Table, np.ndarray, bool]]:
    """Regroup sorted batches so that each table holds whole groups of equal ``key`` (integers).

    Yields the table, where its groups begin (and the end), and whether its first group goes on from the
    table before: only a group of over ``most`` rows is ever handed out in parts.
    """
    rest: list[pa.RecordBatch] = []
    waiting, last, cut = 0, None, None

    def ready(parts: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray, bool]:
        table = pa.Table.from_batches(parts).combine_chunks()
        keys = table[key].to_numpy()
        bounds = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
        return table, bounds, cut is not None and keys[0] == cut

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        if rest and keys[0] != last:
            yield ready(rest)
            rest, waiting, cut = [], 0, None
        changes = np.flatnonzero(np.diff(keys))
        if len(changes):
            end = int(changes[-1]) + 1
            yield ready([*rest, batch.slice(0, end)])
            rest, waiting, cut = [batch.slice(end)], batch.num_rows - end, None
        else:
            rest.append(batch)
            waiting += batch.num_rows
        last = keys[-1]
        if most is not None and waiting > most:
            yield ready(rest)
            rest, waiting, cut = [], 0, last
    if rest:
        yield ready(rest)


def _summary(links: DataFrame) -> tuple:
    row = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For ids ``a`` and ``b`` linked in each row: every id but the smallest of its component, and that one.

    Returns ``id`` and ``root``. Each pass ties all neighbours of an id to the smallest of them, first the
    larger ones, then the others, until nothing changes; the number of passes grows with the logarithm of
    the size. Passes are written to the shared folder, so a lost executor costs no more than one.
    """
    links = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    links = stored(links, "links")
    state = _summary(links)
    while state[0]:
        both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        pairs = F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct(F.col("u"), F.col("m").alias("v"))
        )
        smaller = larger.join(lowest, "u").select(F.inline(pairs)).where("u > v").distinct()
        links, before = stored(smaller, "links"), state
        state = _summary(links)
        if state == before:
            break
    return links.select(F.col("u").alias("id"), F.col("v").alias("root"))

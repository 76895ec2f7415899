"""Run a numpy function over groups of rows, many small groups per Arrow batch.

``groupBy().applyInArrow`` starts a new Arrow stream for every group, which
dominates when groups hold two or three rows. Here rows are partitioned and
sorted by the key, and a task walks the runs of equal keys; a run that continues
in the next batch is carried over. Groups must be bounded by their caller:
``block_pairs`` cuts a large group into blocks whose pairs are groups themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigwatch.llm.tables import map_arrow

BLOCK_ROWS = 256


def map_groups(rows: DataFrame, key: str, function: Callable[[pa.Table], Iterator[dict]], schema: str) -> DataFrame:
    """Apply ``function`` to the rows of each value of the long column ``key``.

    ``function`` takes a table and returns a dict of arrays (or None for nothing);
    the results of a batch are joined, in columns named and typed by ``schema``.
    """
    names = [part.split()[0] for part in schema.split(",")]
    kinds = {"long": pa.int64(), "double": pa.float64(), "int": pa.int32()}
    types = [kinds[part.split()[1]] for part in schema.split(",")]

    def emit(found: list[dict]) -> Iterator[pa.RecordBatch]:
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([f[n] for f in found]), t) for n, t in zip(names, types)], names
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            table, found = pa.Table.from_batches([batch]), []
            for lo, hi in zip(cuts, cuts[1:]):
                part = table.slice(lo, hi - lo)
                if lo == 0 and held and held[0].column(key)[0].as_py() == keys[0]:
                    held.append(part)
                    continue
                if held:
                    found.append(function(pa.concat_tables(held)))
                held = [part]
            yield from emit([f for f in found if f is not None])
        if held and (last := function(pa.concat_tables(held))) is not None:
            yield from emit([last])

    return map_arrow(rows.repartition(F.col(key)).sortWithinPartitions(key), run, schema)


def block_pairs(rows: DataFrame, group: str, member: str, size: Column, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Cut groups into blocks and repeat rows so that every pair of blocks meets once.

    ``size`` is a column with the number of rows in the row's group. Adds ``block``
    (the row's block), ``cell`` (the pair of blocks, a key for ``map_groups``) and ``cross``
    (whether the cell compares two different blocks).
    A group of one block is one cell; a cell never holds much more than two blocks,
    and a group of n rows costs n * n / block_rows rows, not n * n pairs.
    """
    blocks = F.ceil(size / F.lit(block_rows)).cast("int")
    own = F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int")
    return (
        rows.withColumn("_blocks", blocks)
        .withColumn("block", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("cross", F.col("block") != F.col("_other"))
        .withColumn(
            "cell", F.xxhash64(group, F.least("block", "_other"), F.greatest("block", "_other"))
        )
        .drop("_blocks", "_other")
    )


def spanning_links(linked: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(member, smallest member) for each connected set of a symmetric link matrix."""
    label = np.arange(len(ids))
    todo = linked.any(axis=1)
    for seed in np.argsort(ids):
        if not todo[seed]:
            continue
        reached = np.zeros(len(ids), bool)
        edge = np.array([seed])
        reached[seed] = True
        while len(edge):
            edge = np.flatnonzero(linked[edge].any(axis=0) & ~reached)
            reached[edge] = True
        label[reached] = seed
        todo &= ~reached
    moved = label != np.arange(len(ids))
    return ids[moved], ids[label[moved]]

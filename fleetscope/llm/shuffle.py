"""A uniform shuffle into shards of exact size.

The number of rows that each partition sends to each shard is drawn first, from the
same distribution that a shuffle of all rows would give (multivariate hypergeometric),
so that the sizes come out exact. Each partition then deals its rows to the shards in a
random order of its own. Rows travel once, to a random part of their shard, and are
put in random order again within it.

Rows are told apart by their place in the input, never by value, so nulls, equal rows
and a key that holds most of the rows make no difference, and an empty table gives an
empty result. The input must have the same partitions whenever it is computed: a scan
of files has; write or checkpoint anything else first.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows of a shard that are put in order together.
PART_ROWS = 50_000


@lru_cache(maxsize=4)
def _dealt(seed: int, partition: int, counts: tuple[int, ...]) -> np.ndarray:
    """The shard of each row of a partition, in the partition's order."""
    return np.random.default_rng([seed, partition]).permutation(np.repeat(np.arange(len(counts), dtype=np.int32), counts))


def into_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot``, the row's place in its shard.

    Shards differ by one row at most, and slots count from 0 without gaps. The counts
    kept by the driver are ``shards`` numbers for each partition.
    """
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    sizes = {r["p"]: r["n"] for r in numbered.groupBy(F.shiftright("_row", 33).alias("p")).agg(F.count("*").alias("n")).collect()}
    total, rng = sum(sizes.values()), np.random.default_rng(seed)
    left = np.full(shards, total // shards, dtype=np.int64)
    left[rng.permutation(shards)[: total % shards]] += 1
    matrix = {}
    for partition in sorted(sizes):
        draw = rng.multivariate_hypergeometric(left, sizes[partition], method="marginals")
        matrix[partition], left = tuple(map(int, draw)), left - draw
    shared = docs.sparkSession.sparkContext.broadcast(matrix)

    @F.arrow_udf(T.IntegerType())
    def shard(rows: pa.Array) -> pa.Array:
        rows = rows.to_numpy()
        out = np.zeros(len(rows), dtype=np.int32)
        for partition in np.unique(rows >> 33):
            own = rows >> 33 == partition
            dealt, places = _dealt(seed, int(partition), shared.value.get(int(partition), ())), rows[own] & ((1 << 33) - 1)
            if len(places) and places.max() >= len(dealt):
                raise ValueError("the input's partitions changed between two reads; write or checkpoint it first")
            out[own] = dealt[places]
        return pa.array(out)

    parts = max(1, total // shards // PART_ROWS)
    placed = numbered.withColumn("shard", shard("_row")).withColumn("_key", F.xxhash64(F.lit(seed), "_row"))
    placed = placed.withColumn("_part", F.pmod(F.xxhash64(F.lit(seed + 1), "_row"), F.lit(parts)).cast("int"))
    first, before = [], [0] * shards
    counts = {(r["shard"], r["_part"]): r["n"] for r in placed.groupBy("shard", "_part").agg(F.count("*").alias("n")).collect()}
    for part in range(parts):
        for s in range(shards):
            first.append((s, part, before[s]))
            before[s] += counts.get((s, part), 0)
    firsts = docs.sparkSession.createDataFrame(first, "shard int, _part int, _first long")  # one row for each PART_ROWS rows
    order = Window.partitionBy("shard", "_part").orderBy("_key", "_row")
    return (
        placed.withColumn("_place", F.row_number().over(order))
        .join(F.broadcast(firsts), ["shard", "_part"])
        .withColumn("slot", F.col("_first") + F.col("_place") - 1)
        .select(*[F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")], "shard", "slot")
    )

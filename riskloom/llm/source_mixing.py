"""Mixing of sources to target weights: which documents a training mix takes, and where they go.

Every source is cut into blocks of about equal size by a hash of its documents. A source
hands over its blocks in a random order, again from the start where it is to be repeated,
until its target is reached; of the last block only as many documents are taken as fit. A
tree then deals the blocks to the output shards: each node splits the exact number of blocks
of every source between its two halves, drawn from the multivariate hypergeometric
distribution, so shards differ just as if all blocks had been shuffled, without a shuffle
of everything. A split follows from the seed and the node's place alone, so every task
finds the same tree and builds only the branches that its blocks take.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.session import checkpoint_dir

BLOCK = 1 << 18  # words and documents of a block
SHARD_BLOCKS = 256
TAIL = 24  # documents among which the last ones are chosen so that a source meets its target
WORD = r"[^\x20\x09-\x0D]+"


def share_out(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Split ``total`` by weight, with no part above ``most`` times its size; what is cut off goes to the others by weight."""
    targets, open_ = [0.0] * len(sizes), [i for i, w in enumerate(weights) if w > 0]
    while open_:
        rate = max(0.0, total - sum(targets)) / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * rate >= most * sizes[i]]
        for i in full or open_:
            targets[i] = most * sizes[i] if full else weights[i] * rate
        open_ = [i for i in open_ if i not in set(full)] if full else []
    return targets


class ShardTree:
    """Deals the blocks of all sources to shards that hold equally many, or one more."""

    def __init__(self, quotas: Sequence[int], shards: int, seed: int):
        self.quotas, self.shards, self.seed = np.array(quotas, np.int64), shards, seed
        self.total = int(self.quotas.sum())

    def place(self, source: np.ndarray, turn: np.ndarray) -> np.ndarray:
        """The shard of each block, given its source and its turn (from 0) among that source's blocks."""
        found = np.zeros(len(source), np.int64)
        nodes = [(0, self.shards, self.quotas, np.arange(len(source)), np.asarray(turn, np.int64))]
        while nodes:
            low, high, quotas, rows, turns = nodes.pop()
            if not len(rows):
                continue
            if high - low == 1:
                found[rows] = low
                continue
            middle = (low + high) // 2
            room = self.total * middle // self.shards - self.total * low // self.shards
            left = np.random.default_rng([self.seed, low, high]).multivariate_hypergeometric(quotas, room, method="marginals")
            first = turns < left[source[rows]]
            nodes.append((low, middle, left, rows[first], turns[first]))
            nodes.append((middle, high, quotas - left, rows[~first], (turns - left[source[rows]])[~first]))
        return found


def fullest(sizes: Sequence[int], room: int) -> list[bool]:
    """Which sizes to take so that their sum is as near to ``room`` as it can be without exceeding it."""
    sums = [1]  # bit n is set if some of the sizes so far add up to n
    for size in sizes:
        sums.append(sums[-1] | (sums[-1] << size if size <= room else 0) & (2 << room) - 1)
    rest, taken = sums[-1].bit_length() - 1, [False] * len(sizes)
    for i in range(len(sizes) - 1, -1, -1):
        if not sums[i] >> rest & 1:
            taken[i], rest = True, rest - sizes[i]
    return taken


def _fitting(block: pd.DataFrame) -> pd.DataFrame:
    """Add the last block's shard to documents that fill up their source's target: in random
    order as long as they fit, with the last ones chosen for their sizes."""
    block = block.sort_values(["place", "size"])
    sizes, room = block["size"].to_numpy(), int(block["room"].iloc[0])
    ends = np.cumsum(sizes)
    sure = max(0, int(np.searchsorted(ends, room, "right")) - TAIL // 3)
    room -= int(ends[sure - 1]) if sure else 0
    tail = sure + np.flatnonzero((sizes[sure:] > 0) & (sizes[sure:] <= room))[:TAIL]
    takes = np.arange(len(block)) < sure
    takes[tail] = fullest(sizes[tail].tolist(), room)
    block["shards"] = [[*s, last] if take else list(s) for s, last, take in zip(block["shards"], block["last"], takes, strict=True)]
    return block


def draw_documents(
    docs: DataFrame, weights: Sequence[float], share: float, most: float = 2.0, key: str = "doc_id", text: str = "text",
    source: str = "source", seed: int = 0, block: int = BLOCK, shard_blocks: int = SHARD_BLOCKS,
) -> DataFrame:
    """For every document its size in words, its source's size and target, and the shards that take it.

    The mix is to hold ``share`` times the words of all documents. ``weights`` belong to the
    sources in the order of their names, null last, and start over when they run out. No
    source is repeated more than ``most`` times. A document in two shards, or twice in one, is
    taken twice. Null and empty texts have no words and go along with their blocks; an empty
    table gives none. Repeated keys give a row each. The same documents and seed give the same
    mix, however they are stored. The caller's machine holds one row for each source.
    """
    checkpoint_dir(docs.sparkSession)
    narrow = docs.select(
        F.col(key).alias("key"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"), F.xxhash64(F.lit(seed), key).alias("place"),
    ).checkpoint()
    sources = sorted(narrow.groupBy("source").agg(F.sum("size"), F.count(F.lit(1))).collect(), key=lambda s: (s[0] is None, s[0] or ""))
    sizes = [s[1] for s in sources]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(sources))], share * sum(sizes), most)
    plan = [
        (name, i, size, target, int(target // size) if size else 0, round(target) - int(target // size) * size if size else 0, -(-(size + rows) // block))
        for i, ((name, size, rows), target) in enumerate(zip(sources, targets, strict=True))
    ]
    schema = f"name {docs.schema[source].dataType.simpleString()}, number int, source_size long, target double, rounds int, rest long, blocks long"
    plan = docs.sparkSession.createDataFrame(plan, schema)
    placed = narrow.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name"))).withColumn("block", F.pmod("place", "blocks"))

    order = Window.partitionBy("number").orderBy(F.xxhash64(F.lit(seed), "block"), "block")
    before = F.coalesce(F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = placed.groupBy("number", "block", "rounds", "rest").agg(F.sum("size").alias("words")).select(
        "*", F.count(F.lit(1)).over(Window.partitionBy("number")).alias("blocks"), F.row_number().over(order).cast("long").alias("turn"), (F.col("rest") - before).alias("room")
    ).withColumn("draws", F.col("rounds") + (F.col("room") > 0).cast("int")).checkpoint()
    quotas = [0] * len(sources)
    for number, n in blocks.groupBy("number").agg(F.sum("draws")).collect():
        quotas[number] = n
    tree = ShardTree(quotas, max(1, -(-sum(quotas) // shard_blocks)), seed)

    def dealt(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = np.repeat(np.arange(len(part)), part["draws"])
            ends = np.cumsum(part["draws"].to_numpy())
            again = np.arange(len(rows)) - np.repeat(ends - part["draws"].to_numpy(), part["draws"])
            turn = part["turn"].to_numpy()[rows] - 1 + again * part["blocks"].to_numpy()[rows]
            shards = np.split(tree.place(part["number"].to_numpy()[rows], turn), ends[:-1]) if len(part) else []
            partly = ((part["room"] > 0) & (part["room"] < part["words"])).to_numpy()
            yield pd.DataFrame({
                "number": part["number"], "block": part["block"], "room": part["room"].where(partly).astype("Int64"),
                "last": [int(s[-1]) if p else 0 for s, p in zip(shards, partly, strict=True)],
                "shards": [s[: len(s) - p].tolist() for s, p in zip(shards, partly.astype(int), strict=True)],
            })

    dealt_blocks = blocks.mapInPandas(dealt, "number int, block long, room long, last long, shards array<long>")
    found = placed.select("key", "source", "size", "source_size", "target", "place", "number", "block").join(dealt_blocks, ["number", "block"])
    whole = found.filter(F.col("room").isNull())
    partly = found.filter(F.col("room").isNotNull()).groupBy("number").applyInPandas(_fitting, found.schema)
    return whole.unionByName(partly).select(F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target", "shards")


def mix_documents(docs: DataFrame, weights: Sequence[float], share: float, key: str = "doc_id", seed: int = 0, **how) -> DataFrame:
    """The mix itself: every column of each document taken, once for each time it is taken, and
    its ``shard``. Each shard lies in one partition, in random order. Rows with the same key are
    all taken as often as the one of them that is taken most; a null key is never taken. A column
    ``shard`` of the documents is replaced."""
    drawn = draw_documents(docs, weights, share, key=key, seed=seed, **how).select(F.col(key).alias("key"), "shards")
    drawn = drawn.groupBy("key").agg(F.max(F.struct(F.size("shards"), "shards"))["shards"].alias("shards"))
    rows = docs.select(F.col(key).alias("key"), F.struct("*").alias("row")).join(drawn, "key").select("key", "row", F.posexplode("shards").alias("time", "shard"))
    rows = rows.repartition("shard").sortWithinPartitions("shard", F.xxhash64(F.lit(seed), "shard", "time", "key"))
    return rows.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "shard"], "shard")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document go into a mix of one and a half times the corpus, with
    sources weighted 3, 1 and 2 in turn."""
    drawn = draw_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), [3, 1, 2], 1.5)
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"))

"""The trie of all conversation beginnings, for texts that can be encoded once and shared.

A conversation is a path of turn digests. Paths are ordered and cut into shards
at splitters taken from a sample. A beginning whose conversations lie in several
shards is also the beginning of a splitter, so the splitters' own small trie, the
skeleton, is known to every task. Each shard finishes all other nodes in one pass
over its sorted paths, and what it finds below skeleton nodes is added up.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.writers import new_run_dir, write_mart

DIGEST = 16
WORD = r"[^\x20\x09-\x0D]+"
# Path bytes in a shard, and sampled conversations for each splitter.
SHARD_BYTES = 4 << 20
SAMPLE = 40
# Ids in a row of ends, and nodes that a task gathers before it sends them on.
PIECE = 512
HELD_NODES = 50_000

NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
_FOUND = pa.schema(
    [(c, pa.int64()) for c in ("skeleton", *NODE_COLUMNS[:-1])] + [("ends_sha256", pa.string()), ("piece", pa.int64()), ("ends", pa.binary())]
)
_FOUND_SQL = "skeleton long, " + ", ".join(f"{c} long" for c in NODE_COLUMNS[:-1]) + ", ends_sha256 string, piece long, ends binary"


def conversation_paths(conversations: DataFrame, family: int = 20, openings: int = 4) -> DataFrame:
    """Per conversation its ``path`` (digests of all turns in a row) and the ``words`` of each turn.

    The first turns come from the first conversation of its family, those with
    ids up to ``family - 1`` above a multiple of ``family``: a checksum of the id
    tells how many, below ``openings``. The conversation's own later turns follow.
    """
    conv, role, text = F.col("conv_id"), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select(
        (conv - conv % family).cast("long").alias("first"), conv.cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text")
    )
    digest = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"))
    # A family stays in one partition from here on.
    turns = turns.repartition("first").withColumn("place", F.row_number().over(Window.partitionBy("first", "conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")))
    turn = F.struct("place", digest.alias("digest"), F.regexp_count("text", F.lit(WORD)).alias("words"))
    own = turns.groupBy("first", "conv_id").agg(F.sort_array(F.collect_list(turn)).alias("own"))
    opening = F.max(F.when(F.col("conv_id") == F.col("first"), F.slice("own", 1, openings - 1))).over(Window.partitionBy("first"))
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % openings).cast("int")
    rebuilt = F.concat(
        F.slice(F.coalesce("opening", F.slice("own", 1, 0)), F.lit(1), taken), F.slice("own", taken + 1, F.size("own"))
    )
    whole = own.withColumn("opening", opening).select("conv_id", rebuilt.alias("turns"))
    return whole.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.words").alias("words"))


class Skeleton:
    """All beginnings of the splitter paths. Node 0 is the root, and parents come before children."""

    def __init__(self, splitters: list[tuple[bytes, list[int]]]):
        self.below: dict[tuple[int, bytes], int] = {}
        self.parents, self.depths, self.words = [-1], [0], [0]
        for path, words in splitters:
            node = 0
            for depth, count in enumerate(words):
                step = node, path[DIGEST * depth : DIGEST * (depth + 1)]
                if step not in self.below:
                    self.below[step] = len(self.parents)
                    self.parents.append(node)
                    self.depths.append(depth + 1)
                    self.words.append(count)
                node = self.below[step]

    def reach(self, path: bytes) -> int:
        """The deepest node on a path."""
        node = 0
        for at in range(0, len(path), DIGEST):
            below = self.below.get((node, path[at : at + DIGEST]))
            if below is None:
                break
            node = below
        return node


class _Node:
    """A beginning that later paths of the shard can still share."""

    __slots__ = ("conv_id", "members", "words", "waiting", "children", "leaves", "saved", "ends")

    def __init__(self, words: int):
        self.conv_id: int | None = None
        self.members, self.words, self.children, self.leaves, self.saved = 0, words, 0, 0, 0
        self.waiting: list[list] = []  # rows of its children
        self.ends = None

    def add(self, conv_id: int, members: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.members += members


def _shared_turns(a: bytes, b: bytes) -> int:
    if a == b:
        return len(a) // DIGEST
    at = 0
    while a[at : at + DIGEST] == b[at : at + DIGEST]:
        at += DIGEST
    return at // DIGEST


class _Shard:
    """Nodes of one shard, from its conversations in order of path and id."""

    def __init__(self, skeleton: Skeleton, number: int):
        self.skeleton, self.number, self.pieces = skeleton, number, 0
        self.path = b""
        self.top = 0  # skeleton node above the open ones
        self.open: list[_Node] = []
        self.above: dict[int, _Node] = {}
        self.ends: dict[int, list[int]] = {}
        self.rows: list[list] = []

    def _close(self, keep: int) -> None:
        """Finish the open nodes beyond the first ``keep``; each waits for its parent's id."""
        while len(self.open) > keep:
            node = self.open.pop()
            for child in node.waiting:
                child[3] = node.conv_id
            leaves = node.leaves or 1
            saved = node.saved + (node.members - 1) * node.words
            ends = (node.ends or hashlib.sha256()).hexdigest()
            depth = self.skeleton.depths[self.top] + len(self.open) + 1
            row = [None, node.conv_id, depth, None, node.members, node.children, leaves, saved, ends, None, None]
            self.rows.append(row)
            if self.open:
                parent = self.open[-1]
                parent.waiting.append(row)
            else:
                parent = self.above[self.top]
                row[0] = self.top
            parent.add(node.conv_id, node.members)
            parent.children += 1
            parent.leaves += leaves
            parent.saved += saved

    def add(self, path: bytes, conv_id: int, words: list[int]) -> None:
        depth = self.skeleton.depths[self.top]
        shared = _shared_turns(self.path, path)
        if shared > depth:
            self._close(shared - depth)
        else:
            self._close(0)
            self.top = self.skeleton.reach(path)
            depth = self.skeleton.depths[self.top]
            self.above.setdefault(self.top, _Node(0))
        self.path = path
        self.open += [_Node(count) for count in words[depth + len(self.open) :]]
        if not self.open:
            self.above[self.top].add(conv_id, 1)
            ends = self.ends.setdefault(self.top, [])
            ends.append(conv_id)
            if len(ends) == PIECE:
                self._send_ends(self.top)
            return
        node = self.open[-1]
        node.add(conv_id, 1)
        if node.ends is None:
            node.ends = hashlib.sha256(str(conv_id).encode())
        else:
            node.ends.update(f",{conv_id}".encode())

    def _send_ends(self, top: int) -> None:
        ids = np.array(self.ends.pop(top), "<i8")
        self.rows.append([top, *[None] * 8, self.number << 32 | self.pieces, ids.tobytes()])
        self.pieces += 1

    def finished(self, last: bool = False) -> Iterator[pa.RecordBatch]:
        """Rows that no later path can change, once there are many, or all at the end."""
        if last:
            self._close(0)
            for top in list(self.ends):
                self._send_ends(top)
            self.rows += [[top, n.conv_id, None, None, n.members, n.children, n.leaves, n.saved, None, None, None] for top, n in self.above.items()]
        if self.rows and (last or len(self.rows) >= HELD_NODES and not self.open):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*self.rows), _FOUND)], schema=_FOUND)
            self.rows = []


def _splitters(paths: DataFrame, rows: int, shards: int) -> list[tuple[bytes, int, list[int]]]:
    """Path, id and words where each shard but the first begins, at even steps of a sample."""
    if shards < 2:
        return []
    every = max(1, rows // (shards * SAMPLE))
    sample = paths.filter(F.pmod(F.xxhash64("conv_id"), F.lit(every)) == 0)
    # The sample grows with the number of shards only.
    tiled = sample.withColumn("tile", F.ntile(shards).over(Window.orderBy("path", "conv_id")))
    begins = tiled.groupBy("tile").agg(F.min(F.struct("path", "conv_id", "words")).alias("s")).filter("tile > 1").select("s.*")
    return sorted((bytes(r["path"]), r["conv_id"], r["words"]) for r in begins.collect())


def _joined_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each skeleton node's ids, read piece by piece in ascending order."""
    node, digest = None, None
    for batch in batches:
        for top, ends in zip(batch.column("skeleton").to_pylist(), batch.column("ends").to_pylist()):
            if top != node:
                if digest:
                    yield pa.RecordBatch.from_pydict({"skeleton": [node], "ends_sha256": [digest.hexdigest()]})
                node, digest, comma = top, hashlib.sha256(), ""
            digest.update((comma + ",".join(map(str, np.frombuffer(ends, "<i8").tolist()))).encode())
            comma = ","
    if digest:
        yield pa.RecordBatch.from_pydict({"skeleton": [node], "ends_sha256": [digest.hexdigest()]})


def prefix_trie(paths: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """A row for each distinct beginning of the conversations, the empty one included.

    ``conv_id`` is the smallest id among the ``n_convs`` conversations with this
    beginning, ``parent_conv_id`` that of the beginning without its last turn.
    ``n_leaves`` counts the longest beginnings that continue it, ``saved_tokens``
    the words spared if each turn from here on is encoded once for all that share
    it. ``ends_sha256`` is a digest of the ids that end here, in ascending order;
    it reads them one after another, a few at a time. No conversations, no rows.
    """
    spark = paths.sparkSession
    folder = new_run_dir(spark, "prefix_trie")
    paths = write_mart(paths, f"{folder}/paths")
    rows, size = paths.agg(F.count("*"), F.sum(F.octet_length("path"))).first()
    shards = max(1, -(-(size or 0) // shard_bytes))
    begins = _splitters(paths, rows, shards)
    keys = [s[:2] for s in begins]
    skeleton = Skeleton([(path, words) for path, _, words in begins])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = [bisect_right(keys, key) for key in zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())]
            yield batch.append_column("shard", pa.array(shard, pa.int32()))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            for number, path, conv_id, words in zip(*(batch.column(c).to_pylist() for c in ("shard", "path", "conv_id", "words"))):
                if shard is None or shard.number != number:
                    if shard:
                        yield from shard.finished(last=True)
                    shard = _Shard(skeleton, number)
                shard.add(path, conv_id, words)
                yield from shard.finished()
        if shard:
            yield from shard.finished(last=True)

    dealt = paths.mapInArrow(deal, "conv_id long, path binary, words array<int>, shard int")
    dealt = dealt.repartitionById(len(keys) + 1, F.col("shard")).sortWithinPartitions("shard", "path", "conv_id")
    found = write_mart(dealt.mapInArrow(build, _FOUND_SQL), f"{folder}/found")

    # At most one row for each turn of a splitter.
    sums = found.filter("skeleton IS NOT NULL AND depth IS NULL AND ends IS NULL").groupBy("skeleton").agg(
        F.min("conv_id"), *(F.sum(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"))
    )
    parts = {r[0]: list(r)[1:] for r in sums.collect()}
    top: list[tuple] = []
    for node in range(len(skeleton.parents) - 1, -1, -1) if parts else ():
        conv_id, members, children, leaves, saved = parts[node]
        leaves, saved = leaves or 1, saved + (members - 1) * skeleton.words[node]
        top.append((node, conv_id, skeleton.depths[node], skeleton.parents[node], members, children, leaves, saved))
        above = parts.setdefault(skeleton.parents[node], [conv_id, 0, 0, 0, 0])
        above[:] = [min(above[0], conv_id), above[1] + members, above[2] + 1, above[3] + leaves, above[4] + saved]
    ids = {node: conv_id for node, conv_id, *_ in top}
    top = [(*row[:3], ids.get(row[3]), *row[4:]) for row in top]
    upper = spark.createDataFrame(top, "skeleton long, " + ", ".join(f"{c} long" for c in NODE_COLUMNS[:-1]))

    pieces = found.filter("ends IS NOT NULL").select("skeleton", "piece", "ends").repartition("skeleton").sortWithinPartitions("skeleton", "piece")
    ends = pieces.mapInArrow(_joined_ends, "skeleton long, ends_sha256 string")
    upper_rows = upper.join(ends, "skeleton", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())))
    lower = found.filter("depth IS NOT NULL").join(F.broadcast(upper.select("skeleton", F.col("conv_id").alias("above"))), "skeleton", "left")
    lower = lower.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return lower.select(*NODE_COLUMNS).union(upper_rows.select(*NODE_COLUMNS))


def corpus_prefix_trie(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shared beginnings of the conversations table, whose families share their opening turns."""
    return prefix_trie(conversation_paths(spark.read.parquet(f"{sf_dir}/conversations.parquet")))

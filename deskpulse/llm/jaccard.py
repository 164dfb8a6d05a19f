"""Groups of documents whose word shingle sets have a high Jaccard similarity.

Equal sets are merged first. Two similar sets must share shingles among their
smallest hashes, and of those at least one that is rare: each set is listed
under its rarest shared shingles only. Sets listed under one shingle meet first
with the most typical of them, then only those that are not linked to it meet
the others. Lengths, positions and a bitmap of each set rule out pairs before
whole sets are compared; pairs that are connected by then are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.writers import new_run_dir, write_mart
from .components import connected_components
from .textbytes import Words, mix, shingles, slices

BITMAP_BITS = 512
BITMAPS = [f"b{i}" for i in range(BITMAP_BITS // 64)]
# Size of the filter that chooses the documents read again for verification.
FILTER_BITS = 1 << 24
# Pairs that share several tokens of more sets than this meet under one of them only.
OFTEN = 50
# Head tokens of one chunk of sets, and of the bucket that counts them.
CHUNK_TOKENS = 1 << 18
# Most shingles and sets that a block of sets holds on average when pairs are verified.
BLOCK_SHINGLES = 1 << 20
BLOCK_SETS = 1 << 10
# Bytes of a token that are kept beside the number of its bucket.
KEY_BYTES = 5

SET_SCHEMA = "doc_id long, n_shingles long, set_key long, " + ", ".join(f"{b} long" for b in BITMAPS) + ", head array<long>"


def _set_keys(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One hash per set; equal for equal sets."""
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values + np.uint64(7)))])
    return mix(running[offsets[1:]] - running[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def shingle_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: set size, set hash, bitmap, and the smallest shingle hashes."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            values, offsets = shingles(Words(part.column("text")), size)
            n = np.diff(offsets)
            spare = n - (percent * n + 99) // 100
            head = np.minimum(n, spare + spare // 2 + 1)
            owner = np.repeat(np.arange(len(n)), n)
            place = np.arange(len(values)) - offsets[owner]
            # A bit tells whether an odd number of shingles falls on it, so shingles that two sets share cancel out.
            falls = np.zeros(len(n) * BITMAP_BITS, np.uint8)
            np.add.at(falls, owner * BITMAP_BITS + (values % np.uint64(BITMAP_BITS)).astype(np.int64), np.uint8(1))
            maps = np.packbits(falls.reshape(-1, BITMAP_BITS) & 1, axis=1).view(np.int64)
            heads = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(head)]), pa.int32()), pa.array(values.view(np.int64)[place < head[owner]]))
            keys = pa.array(_set_keys(values, offsets), mask=n == 0)
            columns = [part.column("doc_id"), pa.array(n), keys, *(pa.array(m) for m in maps.T.copy()), heads]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", *BITMAPS, "head"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(build, SET_SCHEMA)


def in_chunks(classes: DataFrame) -> DataFrame:
    """The sets with the number of their chunk; a chunk has about ``CHUNK_TOKENS`` head tokens or one set."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            part = np.cumsum(pc.list_value_length(batch.column("head")).to_numpy()) // CHUNK_TOKENS
            yield batch.append_column("chunk", pa.array(chunk + part))
            chunk += int(part[-1]) + 1 if len(part) else 0

    fields = ", ".join(f"{name} {kind}" for name, kind in classes.dtypes)
    return classes.mapInArrow(number, f"{fields}, chunk long")


def _pack(keys: np.ndarray) -> bytes:
    return keys.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].tobytes()


def _unpack(raw: list[bytes]) -> np.ndarray:
    out = np.zeros((sum(map(len, raw)) // KEY_BYTES, 8), np.uint8)
    out[:, :KEY_BYTES] = np.frombuffer(b"".join(raw), np.uint8).reshape(-1, KEY_BYTES)
    return out.view("<u8").ravel()


def _bucket_keys(tokens: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each token and its key there. With the corpus grow the buckets, not what one of them holds."""
    tokens = tokens.view(np.uint64)
    return tokens % np.uint64(buckets), tokens // np.uint64(buckets) & np.uint64((1 << 8 * KEY_BYTES) - 1)


def _tell_tokens(chunks: DataFrame, buckets: int) -> DataFrame:
    """For each chunk and bucket the distinct tokens and how many sets of the chunk have them."""

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pc.unique(batch.column("chunk")):
                heads = batch.filter(pc.equal(batch.column("chunk"), chunk)).column("head")
                tokens, sets = np.unique(heads.flatten().to_numpy(), return_counts=True)
                bucket, keys = _bucket_keys(tokens, buckets)
                order = np.argsort(bucket, kind="stable")
                used, cuts = np.unique(bucket[order], return_index=True)
                split = lambda x: np.split(x[order], cuts[1:]) if len(used) else []
                packed = [_pack(k) for k in split(keys)], [n.tobytes() for n in split(sets.astype("<u4"))]
                columns = [pa.array(used.astype(np.int64)), pa.array([chunk.as_py()] * len(used), pa.int64()), *(pa.array(p, pa.binary()) for p in packed)]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "chunk", "keys", "sets"])

    return chunks.select("chunk", "head").mapInArrow(tell, "bucket long, chunk long, keys binary, sets binary")


def _count_sets(table: pa.Table) -> pa.Table:
    """Of one bucket's tokens those of several sets, with the number of sets, for each chunk that has them."""
    keys = _unpack(table["keys"].to_pylist())
    sets = np.frombuffer(b"".join(table["sets"].to_pylist()), "<u4")
    _, which = np.unique(keys, return_inverse=True)
    total = np.bincount(which, sets).astype(np.int64)[which]
    cuts = np.cumsum(pc.binary_length(table["sets"]).to_numpy() // 4)[:-1]
    answers = [(k[t > 1], t[t > 1]) for k, t in zip(np.split(keys, cuts), np.split(total, cuts))]
    packed = {"keys": pa.array([_pack(k) for k, _ in answers], pa.binary()), "sets": pa.array([t.astype("<u8").tobytes() for _, t in answers], pa.binary())}
    return pa.table({"bucket": table["bucket"], "chunk": table["chunk"], **packed}).filter(pa.array([len(k) > 0 for k, _ in answers]))


def _least_overlap(n: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that a set of ``n`` shares with any set it links to."""
    return (percent * n + 99) // 100


def rare_index(chunks: DataFrame, percent: int) -> DataFrame:
    """Rows of (token, set) for the rarest tokens of each set that other sets have too."""
    total = chunks.agg(F.sum(F.size("head"))).first()[0] or 0
    buckets = max(1, -(-total // CHUNK_TOKENS))
    counted = _tell_tokens(chunks, buckets).groupBy("bucket").applyInArrow(_count_sets, "bucket long, chunk long, keys binary, sets binary")

    def choose(sets: pa.Table, shared: pa.Table) -> pa.Table:
        n = sets["n"].to_numpy()
        head = pc.list_value_length(sets["head"]).to_numpy().astype(np.int64)
        owner = np.repeat(np.arange(len(n)), head)
        pos = np.arange(len(owner)) - np.repeat(np.cumsum(head) - head, head)
        bucket, key = _bucket_keys(pc.list_flatten(sets["head"]).to_numpy(), buckets)
        token = key * np.uint64(buckets) + bucket
        sizes = pc.binary_length(shared["sets"]).to_numpy() // 8
        known = _unpack(shared["keys"].to_pylist()) * np.uint64(buckets) + np.repeat(shared["bucket"].to_numpy().astype(np.uint64), sizes)
        frequency = np.frombuffer(b"".join(shared["sets"].to_pylist()), "<u8").astype(np.int64)
        order = np.argsort(known)
        known, frequency = np.append(known[order], np.uint64(0)), np.append(frequency[order], 0)
        at = np.searchsorted(known[:-1], token)
        frequency = np.where(known[at] == token, frequency[at], 0)
        use = np.flatnonzero(frequency > 1)
        use = use[np.lexsort((token[use], frequency[use], owner[use]))]
        owner, pos, token, frequency = owner[use], pos[use], token[use], frequency[use]
        number = np.bincount(owner, minlength=len(n))
        weight = np.bincount(owner, np.log2(frequency), len(n)) / np.maximum(head, 1)
        least = _least_overlap(n, percent)
        # Smaller partners have a shorter common part, which lengthens the prefix.
        taken = number - (least - _least_overlap(least, percent)) // 2
        chosen = np.arange(len(owner)) - (np.cumsum(number) - number)[owner] < taken[owner]
        owner, pos, token, frequency = owner[chosen], pos[chosen], token[chosen].view(np.int64), frequency[chosen]
        often = np.concatenate([[0], np.cumsum(np.bincount(owner[frequency > OFTEN], minlength=len(n)))])
        often = pa.ListArray.from_arrays(pa.array(often, pa.int32()), pa.array(token[frequency > OFTEN]))
        rows = sets.select(["set_key", "n", *BITMAPS]).append_column("weight", pa.array(weight)).append_column("often", often)
        return rows.take(pa.array(owner)).append_column("token", pa.array(token)).append_column("pos", pa.array(pos))

    schema = "set_key long, n long, " + ", ".join(f"{b} long" for b in BITMAPS) + ", weight double, often array<long>, token long, pos long"
    return chunks.groupBy("chunk").cogroup(counted.groupBy("chunk")).applyInArrow(choose, schema)


def _apart() -> Column:
    """Bits that differ between ``x`` and ``y``; each stands for a shingle, at least, that only one of them has."""
    return reduce(lambda s, c: s + c, (F.bit_count(F.col(f"x.{m}").bitwiseXOR(F.col(f"y.{m}"))) for m in BITMAPS))


def _possible(percent: int) -> Column:
    """Whether the rows ``x`` and ``y`` can still be similar enough."""
    nx, ny = F.col("x.n"), F.col("y.n")
    least = percent * (nx + ny) / (100 + percent) - 1e-6  # shingles that the two must share
    px, py = F.col("x.pos"), F.col("y.pos")
    by_position = F.least(px, py) + 1 + F.least(nx - px, ny - py) - 1
    return (100 * F.least(nx, ny) >= percent * F.greatest(nx, ny)) & (by_position >= least) & (nx + ny - _apart() >= 2 * least)


def whole_sets(pairs: DataFrame, docs: DataFrame, classes: DataFrame, size: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """The set keys in the pairs (a, b), and their whole sets, read from the documents again."""
    ends = pairs.select(F.col("a").alias("set_key"), F.col("b").alias("other")).union(pairs.select("b", "a"))
    keys = ends.groupBy("set_key").agg(F.least("set_key", F.min("other")).alias("crowd"))
    keys = write_mart(keys.join(classes.select("set_key", "doc_id", "n"), "set_key"), f"{folder}_keys")
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    wanted = keys.filter("doc_id IS NOT NULL").select(slot.alias("slot"))
    # At most FILTER_BITS / 64 rows, whatever the number of documents.
    words = wanted.groupBy(F.floor(F.col("slot") / 64).alias("word")).agg(F.expr("bit_or(shiftleft(1L, CAST(slot % 64 AS INT)))").alias("bits")).toArrow()
    chosen = np.zeros(FILTER_BITS // 64, np.int64)
    chosen[words["word"].to_numpy()] = words["bits"].to_numpy()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("slot").to_numpy()
            use = (chosen[at >> 6] >> (at & 63)) & 1 == 1
            use |= batch.column("doc_id").is_null().to_numpy(zero_copy_only=False)
            for part in slices([batch.filter(pa.array(use))]):
                values, offsets = shingles(Words(part.column("text")), size)
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(_set_keys(values, offsets)), lists], ["set_key", "shingles"])

    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("slot", slot)
    sets = read.mapInArrow(build, "set_key long, shingles array<long>").join(keys.select("set_key"), "set_key").dropDuplicates(["set_key"])
    return keys, write_mart(sets, f"{folder}_sets")


def compared(pairs: DataFrame, keys: DataFrame, sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """The pairs whose sets are similar enough, compared block by block.

    Sets with the same least partner form a crowd, and large crowds are cut into
    blocks of bounded size. A set is sent once to each pair of blocks that has
    pairs with it, not once for each of its partners.
    """
    parts = keys.groupBy("crowd").agg(F.ceil(F.greatest(F.sum("n") / BLOCK_SHINGLES, F.count("*") / BLOCK_SETS)).alias("parts"))
    block = F.xxhash64("crowd", F.pmod(F.xxhash64("set_key"), F.col("parts")))
    blocks = keys.join(parts, "crowd").select("set_key", block.alias("block"))
    placed = write_mart(pairs.join(blocks.toDF("a", "x"), "a").join(blocks.toDF("b", "y"), "b"), f"{folder}_blocks")
    wanted = placed.select(F.col("x").alias("for_x"), F.col("y").alias("for_y"), F.explode(F.array("a", "b")).alias("set_key")).distinct()
    sent = wanted.join(sets, "set_key")

    def compare(asked: pa.Table, members: pa.Table) -> pa.Table:
        members = members.sort_by("set_key")
        ends = np.cumsum(pc.list_value_length(members["shingles"]).to_numpy())
        values, codes = np.unique(pc.list_flatten(members["shingles"]).to_numpy(), return_inverse=True)
        codes = np.split(codes, ends[:-1])
        asked = asked.select(["a", "b"]).sort_by("a")
        a, b = (np.searchsorted(members["set_key"].to_numpy(), asked[c].to_numpy()).tolist() for c in ("a", "b"))
        inside = np.zeros(len(values), bool)
        similar, before = [], None
        for i, j in zip(a, b):
            if i != before:
                inside[:] = False
                inside[codes[i]] = True
                before = i
            common = np.count_nonzero(inside[codes[j]])
            similar.append(100 * common >= percent * (len(codes[i]) + len(codes[j]) - common))
        return asked.filter(pa.array(similar, pa.bool_()))

    return placed.groupBy("x", "y").cogroup(sent.groupBy("for_x", "for_y")).applyInArrow(compare, "a long, b long")


def joining_links(pairs: DataFrame, links: DataFrame, keys: DataFrame, sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """Enough links among the pairs (a, b, apart) to join all sets that ``links`` and the pairs connect.

    Each set is compared with the one that seems nearest first. Most versions of
    one text are connected then, and pairs of connected sets need no comparison.
    """
    ends = pairs.select(F.col("a").alias("set_key"), "apart", "a", "b").union(pairs.select("b", "apart", "a", "b"))
    nearest = ends.groupBy("set_key").agg(F.min(F.struct("apart", "a", "b")).alias("p")).select("p.a", "p.b").distinct()
    nearest = write_mart(nearest, f"{folder}_nearest")
    near = links.union(compared(nearest, keys, sets, percent, f"{folder}_near"))
    near = write_mart(near, f"{folder}_near_links")
    star = connected_components(near, f"{folder}_components")
    left = pairs.select("a", "b").join(nearest, ["a", "b"], "left_anti")
    for end in ("a", "b"):
        left = left.join(star.toDF(end, f"root_{end}"), end, "left")
    left = left.filter(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")
    return near.union(compared(write_mart(left, f"{folder}_left"), keys, sets, percent, folder))


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Per document row: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents link when their sets of ``size``-word shingles have a Jaccard
    similarity of ``percent`` or more; ``component_id`` is the smallest id that
    links lead to. A text of fewer words is one shingle. Documents without words
    link to nothing. Documents without an id take part; a group of only such
    documents has no component id.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be over 50 and at most 100")
    folder = new_run_dir(docs.sparkSession, "jaccard")
    sets = write_mart(shingle_sets(docs, size, percent), f"{folder}/sets")
    once = [F.first(c).alias(c) for c in (*BITMAPS, "head")]
    classes = sets.filter("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), *once)
    classes = write_mart(in_chunks(classes), f"{folder}/classes")
    index = write_mart(rare_index(classes, percent), f"{folder}/index")

    entry = ["weight", "set_key", "n", "pos", *BITMAPS]
    typical = index.groupBy("token").agg(F.max(F.struct(*entry)).alias("t")).select("token", "t.*")
    pair = [F.least("x.set_key", "y.set_key").alias("a"), F.greatest("x.set_key", "y.set_key").alias("b")]
    other = F.col("x.set_key") != F.col("y.set_key")
    same_token = F.col("x.token") == F.col("y.token")
    met = index.alias("x").join(typical.alias("y"), same_token & other & _possible(percent)).select(*pair).distinct()
    met = write_mart(met, f"{folder}/first_pairs")
    links = compared(met, *whole_sets(met, docs, classes, size, f"{folder}/first"), percent, f"{folder}/first")
    links = write_mart(links, f"{folder}/first_links")

    # Whoever is linked to the typical set of a token needs no link to others that are, too.
    centre = typical.select("token", F.col("set_key").alias("centre"))
    known = links.select("a", "b", F.lit(True).alias("linked"))
    placed = index.join(centre, "token").withColumns({"a": F.least("set_key", "centre"), "b": F.greatest("set_key", "centre")})
    placed = placed.join(known, ["a", "b"], "left").withColumn("linked", F.coalesce("linked", F.col("set_key") == F.col("centre"))).drop("a", "b", "centre")
    placed = write_mart(placed, f"{folder}/placed")
    once_each = F.col("y.linked") | (F.col("x.set_key") < F.col("y.set_key"))
    common = F.array_min(F.array_intersect("x.often", "y.often"))
    one_token = ~F.array_contains("x.often", F.col("x.token")) | (F.col("x.token") == common)
    rest = placed.filter("NOT linked").alias("x").join(placed.alias("y"), same_token & other & once_each & _possible(percent) & one_token)
    rest = rest.select(*pair, _apart().alias("apart")).distinct()
    rest = write_mart(rest.join(met, ["a", "b"], "left_anti"), f"{folder}/other_pairs")
    links = joining_links(rest, links, *whole_sets(rest, docs, classes, size, f"{folder}/other"), percent, f"{folder}/other")
    star = connected_components(links, f"{folder}/components")

    roots = classes.select("set_key", "doc_id").join(star.withColumnRenamed("node", "set_key"), "set_key", "left")
    roots = roots.withColumn("root", F.coalesce("root", "set_key"))
    least = roots.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = roots.join(least, "root").select("set_key", "component_id")
    found = sets.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def keep_one_per_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest id stays.

    Documents without words or without an id stay. Rows that repeat an id and
    its text are copies as well, and one of them stays.
    """
    groups = write_mart(similar_groups(docs, size, percent), f"{new_run_dir(docs.sparkSession, 'near_copies')}/groups")
    copies = groups.filter("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    repeated = groups.filter("doc_id IS NOT NULL AND n_shingles > 0").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    single = kept.join(repeated, "doc_id", "left_anti").select(*docs.columns)
    return single.union(kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"]))


def corpus_similar_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), size=3, percent=90)

"""Corpus scoring with a Brown class bigram model.

Every word that occurs often enough to have a context gets a class from its
neighbours. Exchange clustering of the most frequent words gives first classes;
then, in rounds over the whole vocabulary, each word moves to the class that makes
the classes next to it most likely. The rarest words fall in classes by how
often they occur. A text's probability is the
product of class transitions and of the words' shares in their classes. Counts
cover the whole training text. For transitions each training word counts as if
it had occurred once less, so that words seen once stand for unseen ones. Unseen
words share the probability of their class; the numbers of words seen once and
twice tell how many there may be (the Chao1 estimate).

Texts are held as chunks: a vocabulary, and each word as its number in it. Only
vocabularies travel to be counted, not every word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.writers import new_run_dir, write_mart
from .textbytes import Words, slices

# Words with fewer occurrences have too few neighbours to tell their class.
LEAST_COUNT = 5
# The most frequent words, from which the first classes are made.
FIRST_WORDS = 1000
CLASSES = 48
EXCHANGE_ROUNDS = 6
VOCABULARY_ROUNDS = 2
# Classes after the clustered ones: the end, words never seen, and rare words by powers of two.
END, UNSEEN, BANDS = CLASSES, CLASSES + 1, (LEAST_COUNT - 1).bit_length()
ALL_CLASSES = UNSEEN + 1 + BANDS
# What can stand next to a word while classes are made: a class, the end, or a word without class.
NO_CLASS, NEIGHBOURS = CLASSES + 1, CLASSES + 2
CHUNK_WORDS = 1_000_000
BUCKET_BYTES = 8 << 20
PSEUDO_COUNT = 0.1
TRANSITION_WEIGHT = 20.0

_CHUNKS = "chunk long, doc_ids binary, held binary, lengths binary, codes binary, vocabulary binary, counts binary, edges binary"


def _planes(x: np.ndarray) -> bytes:
    """The bytes of an array with those of equal weight together, which compresses well."""
    return np.ascontiguousarray(x).view(np.uint8).reshape(len(x), -1).T.tobytes() if len(x) else b""


def _from_planes(raw: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _row(schema: str, values: list) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "double": pa.float64(), "boolean": pa.bool_()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(v, kinds[k]) for v, (_, k) in zip(values, fields)], [n for n, _ in fields])


def chunked(docs: DataFrame, buckets: int) -> DataFrame:
    """Texts as chunks; the vocabulary is ordered by bucket, ``edges`` tells where each begins."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held: list[tuple[np.ndarray, ...]] = []

        def chunk() -> pa.RecordBatch:
            hashes, doc_ids, out, lengths = (np.concatenate(x) for x in zip(*held))
            vocabulary, codes = np.unique(hashes, return_inverse=True)
            training = np.repeat(~out, lengths)
            counts = np.bincount(codes[training], minlength=len(vocabulary))
            bucket = (vocabulary % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            place = np.empty_like(order)
            place[order] = np.arange(len(order))
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            packed = [doc_ids.tobytes(), out.tobytes(), lengths.astype("<i8").tobytes(), _planes(place[codes].astype("<u4"))]
            packed += [_planes(vocabulary[order]), _planes(counts[order].astype("<i8")), edges.astype("<i8").tobytes()]
            return _row(_CHUNKS, [[number], *([p] for p in packed)])

        for part in slices(batches):
            words = Words(part.column("text"))
            known = part.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
            doc_ids = np.stack([part.column("doc_id").fill_null(0).to_numpy(), known], axis=1).astype("<i8")
            held.append((words.hashes(), doc_ids, part.column("held").to_numpy(zero_copy_only=False), np.diff(words.first)))
            if sum(len(h[0]) for h in held) >= CHUNK_WORDS:
                yield chunk()
                number, held = number + 1, []
        if held:
            yield chunk()

    return docs.mapInArrow(build, _CHUNKS)


_COUNTS = "chunk long, bucket long, keys binary, counts binary"
_TOP, _BY_BAND = -1, -2


def corpus_counts(chunks: DataFrame) -> DataFrame:
    """For each chunk and bucket the corpus counts of its words, in the chunk's order.

    Chunk -1 has each bucket's most frequent words, chunk -2 its number of
    distinct words, how many of them occur once and twice, and the occurrences of
    all words and of rare ones by band.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, counts = _from_planes(row["vocabulary"], "<u8"), _from_planes(row["counts"], "<i8")
                edges = np.frombuffer(row["edges"], "<i8")
                full = np.flatnonzero(np.diff(edges))
                cut = [(edges[b], edges[b + 1]) for b in full]
                yield _row(_COUNTS, [[row["chunk"]] * len(full), full, [_planes(keys[a:b]) for a, b in cut], [_planes(counts[a:b]) for a, b in cut]])

    def count(table: pa.Table) -> pa.Table:
        keys = [_from_planes(x, "<u8") for x in table["keys"].to_pylist()]
        counts = np.concatenate([_from_planes(x, "<i8") for x in table["counts"].to_pylist()])
        distinct, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.zeros(len(distinct), np.int64)
        np.add.at(total, inverse, counts)
        found = np.split(total[inverse], np.cumsum([len(k) for k in keys])[:-1])
        top = np.lexsort((distinct, -total))[:FIRST_WORDS]
        top = top[total[top] > 0]
        rare = total[(total > 0) & (total < LEAST_COUNT)]
        bands = np.concatenate([[total.sum()], np.bincount(_band(rare), rare, BANDS)]).astype("<i8")
        bucket = table["bucket"][0].as_py()
        rows = [[*table["chunk"].to_pylist(), _TOP, _BY_BAND], [bucket] * (len(keys) + 2)]
        rows += [[None] * len(keys) + [distinct[top].tobytes(), np.array([(total > 0).sum(), (total == 1).sum(), (total == 2).sum()], "<i8").tobytes()]]
        rows += [[*(_planes(f) for f in found), total[top].tobytes(), bands.tobytes()]]
        return pa.Table.from_batches([_row(_COUNTS, rows)])

    return chunks.select("chunk", "vocabulary", "counts", "edges").mapInArrow(send, _COUNTS).groupBy("bucket").applyInArrow(count, _COUNTS)


def _band(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(counts, 1)).astype(np.int64), BANDS - 1)


def _sum_matrix(parts: DataFrame, size: int) -> np.ndarray:
    """Sum of square matrices that tasks sent as (line, values) rows; ``size`` is fixed."""

    def add(table: pa.Table) -> pa.Table:
        values = np.sum([_from_planes(x, "<i8") for x in table["sums"].to_pylist()], axis=0)
        return pa.table({"line": pa.array([table["line"][0].as_py()]), "sums": pa.array([_planes(values)], pa.binary())})

    out = np.zeros((size, size), np.int64)
    for row in parts.groupBy("line").applyInArrow(add, "line long, sums binary").toArrow().to_pylist():
        out[row["line"]] = _from_planes(row["sums"], "<i8")
    return out


def _lines(matrix: np.ndarray) -> pa.RecordBatch:
    used = np.flatnonzero(matrix.any(axis=1))
    return _row("line long, sums binary", [used, [_planes(matrix[i]) for i in used]])


def _with_ends(values: np.ndarray, lengths: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Values of all texts with an end after each, and a first end before them all."""
    ends = np.cumsum(lengths)
    return np.insert(values, ends, end), ends + np.arange(len(lengths))


def frequent_bigrams(chunks: DataFrame, top: np.ndarray) -> np.ndarray:
    """How often each frequent word follows another in the training texts."""
    size = len(top) + 1
    order = np.argsort(top)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                keys = _from_planes(row["vocabulary"], "<u8")
                at = np.minimum(np.searchsorted(top, keys, sorter=order), len(top) - 1)
                number = np.where(top[order[at]] == keys, order[at], len(top))
                lengths = np.frombuffer(row["lengths"], "<i8")
                training = np.repeat(~np.frombuffer(row["held"], bool), lengths)
                words = number[_from_planes(row["codes"], "<u4")] if len(keys) else np.empty(0, np.int64)
                words, _ = _with_ends(np.where(training, words, len(top)), lengths, len(top))
                total += np.bincount(words[:-1] * size + words[1:], minlength=size * size)
        yield _lines(total.reshape(size, size))

    parts = chunks.select("held", "lengths", "codes", "vocabulary").mapInArrow(count, "line long, sums binary")
    return _sum_matrix(parts, size)[:-1, :-1]


def exchange_classes(bigrams: np.ndarray, classes: int = CLASSES, rounds: int = EXCHANGE_ROUNDS) -> np.ndarray:
    """Class of each word; words move one by one to where the bigrams become most likely."""
    n = len(bigrams)
    of = np.arange(n) % classes
    if not n:
        return of
    member = np.zeros((n, classes))
    member[np.arange(n), of] = 1
    between = member.T @ bigrams @ member
    entropy = lambda x: x * np.log(np.maximum(x, 1))

    for _ in range(rounds):
        moved = 0
        for word in range(n):
            old = of[word]
            member[word, old] = 0
            right, left = bigrams[word] @ member, bigrams[:, word] @ member
            own = bigrams[word, word]
            between[old] -= right
            between[:, old] -= left
            between[old, old] -= own
            rows, columns, diagonal = between.sum(axis=1), between.sum(axis=0), np.diag(between)
            # Change of the likelihood when the word joins each class.
            gain = (entropy(between + right) - entropy(between)).sum(axis=1) + (entropy(between + left[:, None]) - entropy(between)).sum(axis=0)
            gain += entropy(diagonal + left + right + own) - entropy(diagonal + left) - entropy(diagonal + right) + entropy(diagonal)
            gain -= entropy(rows + right.sum() + own + left) - entropy(rows) + entropy(columns + left.sum() + own + right) - entropy(columns)
            new = int(np.argmax(gain))
            between[new] += right
            between[:, new] += left
            between[new, new] += own
            member[word, new] = 1
            of[word] = new
            moved += new != old
        if not moved:
            break
    return of


_PROFILES = "chunk long, bucket long, keys binary, words binary, neighbours binary, counts binary, pairs binary"
_KINDS = "chunk long, bucket long, kinds binary"
_BY_CLASS = -1


def _in_order(found: pa.Table, column: str, kind: str) -> np.ndarray:
    """A chunk's values from all buckets, in the order of its vocabulary."""
    parts = sorted((b, v) for b, v in zip(found["bucket"].to_pylist(), found[column].to_pylist()) if v is not None)
    return np.concatenate([np.empty(0, kind), *(_from_planes(v, kind) for _, v in parts)])


def neighbour_profiles(chunks: DataFrame, found: DataFrame, top: np.ndarray, first: np.ndarray) -> DataFrame:
    """For each chunk and bucket, how often each class stands before and after each word.

    Without ``kinds`` in ``found`` only the words in ``top`` have classes, those
    in ``first``. One row of each chunk also has the counts of all class pairs.
    """
    order = np.argsort(top)

    def count(chunk: pa.Table, found: pa.Table) -> pa.Table:
        if not len(chunk):
            return pa.Table.from_batches([_row(_PROFILES, [[]] * 7)])
        row = chunk.to_pylist()[0]
        keys, codes = _from_planes(row["vocabulary"], "<u8"), _from_planes(row["codes"], "<u4")
        frequent = _in_order(found, "counts", "<i8") >= LEAST_COUNT
        kinds = np.full(len(keys), NO_CLASS, np.int64)
        known = _in_order(found, "kinds", "u1")
        if len(known):
            kinds[frequent] = known
        elif len(top) and len(keys):
            at = order[np.minimum(np.searchsorted(top, keys, sorter=order), len(top) - 1)]
            kinds = np.where(top[at] == keys, first[at], NO_CLASS)
        lengths = np.frombuffer(row["lengths"], "<i8")
        training = ~np.frombuffer(row["held"], bool)
        line, stops = _with_ends(kinds[codes], lengths, END)
        line = np.concatenate([[END], line])
        use = np.repeat(training, lengths + 1)
        pairs = np.bincount((line[:-1] * NEIGHBOURS + line[1:])[use], minlength=NEIGHBOURS**2)
        is_word = np.ones(len(use), bool)
        is_word[stops] = False
        at = np.flatnonzero(use & is_word) + 1
        words = codes[np.repeat(training, lengths)].astype(np.int64)
        at, words = at[frequent[words]], words[frequent[words]]
        width = 2 * NEIGHBOURS
        seen, counts = np.unique(np.concatenate([words * width + line[at - 1], words * width + NEIGHBOURS + line[at + 1]]), return_counts=True)
        words, neighbours = np.divmod(seen, width)
        edges = np.frombuffer(row["edges"], "<i8")
        number = np.concatenate([[0], np.cumsum(frequent)])
        rows: list[list] = [[] for _ in range(7)]
        for bucket in np.flatnonzero(np.diff(number[edges])):
            a, b = edges[bucket], edges[bucket + 1]
            low, high = np.searchsorted(words, [a, b])
            packed = [_planes(keys[a:b][frequent[a:b]]), _planes((number[words[low:high]] - number[a]).astype("<u4"))]
            packed += [_planes(neighbours[low:high].astype("u1")), _planes(counts[low:high].astype("<u4")), None]
            for column, value in zip(rows, [row["chunk"], int(bucket), *packed]):
                column.append(value)
        for column, value in zip(rows, [row["chunk"], None, None, None, None, None, _planes(pairs.astype("<i8"))]):
            column.append(value)
        return pa.Table.from_batches([_row(_PROFILES, rows)])

    lean = chunks.select("chunk", "held", "lengths", "codes", "vocabulary", "edges")
    return lean.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(count, _PROFILES)


def likeliest_classes(profiles: DataFrame, pairs: np.ndarray) -> DataFrame:
    """For each chunk and bucket the best classes of its frequent words, in the chunk's order.

    ``pairs`` has the counts of class pairs so far. Chunk -1 has each bucket's
    occurrences by class.
    """
    smooth = pairs + 0.5
    link = np.log(smooth * smooth.sum() / (smooth.sum(axis=1, keepdims=True) * smooth.sum(axis=0)))
    weights = np.concatenate([link[:, :CLASSES], link[:CLASSES].T])

    def choose(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        keys = [_from_planes(r["keys"], "<u8") for r in rows]
        distinct, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        value, total = np.zeros((len(distinct), CLASSES)), np.zeros(len(distinct), np.int64)
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        for row, own in zip(rows, np.split(inverse, cuts)):
            words, counts = own[_from_planes(row["words"], "<u4")], _from_planes(row["counts"], "<u4").astype(np.int64)
            neighbours = _from_planes(row["neighbours"], "u1")
            after = neighbours >= NEIGHBOURS
            np.add.at(total, words[after], counts[after])
            # Entries are in the order of the words, so those of a word are added up in one go.
            begins = np.flatnonzero(np.diff(words, prepend=-1))
            for a in range(0, len(begins), 1 << 14):
                part = begins[a : a + (1 << 14)]
                end = begins[a + (1 << 14)] if a + (1 << 14) < len(begins) else len(words)
                value[words[part]] += np.add.reduceat(weights[neighbours[part[0] : end]] * counts[part[0] : end, None], part - part[0])
        kinds = value.argmax(axis=1)
        by_class = np.bincount(kinds, total, CLASSES).astype("<i8")
        found = [_planes(k.astype("u1")) for k in np.split(kinds[inverse], cuts)]
        bucket = rows[0]["bucket"]
        return pa.Table.from_batches([_row(_KINDS, [[*(r["chunk"] for r in rows), _BY_CLASS], [bucket] * (len(rows) + 1), [*found, by_class.tobytes()]])])

    return profiles.filter("bucket IS NOT NULL").drop("pairs").groupBy("bucket").applyInArrow(choose, _KINDS)


def _add_up(parts: DataFrame, column: str, size: int) -> np.ndarray:
    """Sum of a column of flat square matrices."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size**2, np.int64)
        for batch in batches:
            for raw in batch.column(column).to_pylist():
                total += _from_planes(raw, "<i8")
        yield _lines(total.reshape(size, size))

    return _sum_matrix(parts.select(column).filter(F.col(column).isNotNull()).mapInArrow(add, "line long, sums binary"), size)


_SCORED = "chunk long, doc_ids binary, held binary, lengths binary, classes binary, known binary, base binary, words binary, transitions binary"


def score_texts(docs: DataFrame) -> DataFrame:
    """Per document row ``held_out``, token counts and the log10 probabilities of its text.

    One text in ten is held out by a checksum of its id and not learned from; a
    null id counts as an empty one. Null texts are empty and have just an end.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "class_model")
    held = F.crc32(F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held.alias("held"), "text")
    size = docs.agg(F.sum(F.octet_length("text")), F.count("*"), F.sum(F.when(~F.col("held"), 1))).first()
    texts = size[2] or 0
    chunks = write_mart(chunked(docs, max(1, -(-(size[0] or 0) // BUCKET_BYTES))), f"{folder}/chunks")
    counts = write_mart(corpus_counts(chunks), f"{folder}/counts")

    # Bounded by the number of buckets: a list of frequent words and a few sums from each.
    stats = counts.filter(F.col("chunk") == _BY_BAND).select("keys", "counts").toArrow().to_pylist()
    bands = np.sum([np.frombuffer(r["counts"], "<i8") for r in stats], axis=0) if stats else np.zeros(1 + BANDS, np.int64)
    tokens = int(bands[0]) + texts
    distinct, once, twice = np.sum([np.frombuffer(r["keys"], "<i8") for r in stats], axis=0).tolist() if stats else (0, 0, 0)
    distinct += texts > 0
    unseen_words = max(1.0, once * (once - 1) / (2 * (twice + 1)))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield _row("word long, n long", [np.frombuffer(row["keys"], "<i8"), np.frombuffer(row["counts"], "<i8")])

    frequent = counts.filter(F.col("chunk") == _TOP).select("keys", "counts").mapInArrow(each, "word long, n long")
    frequent = frequent.orderBy(F.desc("n"), "word").limit(FIRST_WORDS).toArrow()
    top = frequent["word"].to_numpy().view(np.uint64)
    first = exchange_classes(frequent_bigrams(chunks, top).astype(np.float64)) if len(top) else np.empty(0, np.int64)
    counts = counts.filter("chunk >= 0").select("chunk", "bucket", "counts", F.lit(None).cast("binary").alias("kinds"))
    found = counts
    for number in range(VOCABULARY_ROUNDS):
        profiles = write_mart(neighbour_profiles(chunks, found, top, first), f"{folder}/profiles_{number}")
        kinds = write_mart(likeliest_classes(profiles, _add_up(profiles, "pairs", NEIGHBOURS)), f"{folder}/kinds_{number}")
        found = counts.unionByName(kinds.filter("chunk >= 0"), allowMissingColumns=True)
    # Again a few sums from each bucket.
    by_class = [np.frombuffer(r["kinds"], "<i8") for r in kinds.filter(F.col("chunk") == _BY_CLASS).select("kinds").toArrow().to_pylist()]
    totals = np.ones(ALL_CLASSES)
    totals[:CLASSES] = np.maximum(1, np.sum([np.zeros(CLASSES), *by_class], axis=0))
    totals[UNSEEN + 1 :] = np.maximum(1, bands[1:])
    floor = tokens + PSEUDO_COUNT * (distinct + 1)

    def look_up(chunk: pa.Table, found: pa.Table) -> pa.Table:
        """Classes of all words of a chunk, and sums that need no transitions."""
        if not len(chunk):
            return pa.Table.from_batches([_row(_SCORED, [[]] * 9)])
        row = chunk.to_pylist()[0]
        seen = _in_order(found, "counts", "<i8")
        codes = _from_planes(row["codes"], "<u4")
        lengths, out = np.frombuffer(row["lengths"], "<i8"), np.frombuffer(row["held"], bool)
        kind = np.where(seen > 0, UNSEEN + 1 + _band(seen), UNSEEN)
        once_less = np.where(seen > 1, UNSEEN + 1 + _band(seen - 1), UNSEEN)
        kind[seen >= LEAST_COUNT] = _in_order(found, "kinds", "u1")
        once_less = np.where(seen > LEAST_COUNT, kind, once_less)
        share = np.where(seen > 0, np.log10(np.maximum(seen, 1) / totals[kind]), -np.log10(unseen_words))
        base = np.log10((seen + PSEUDO_COUNT) / floor)
        ends = np.cumsum(lengths)
        summed = lambda x: np.diff(np.concatenate([[0], np.cumsum(x[codes])])[np.concatenate([[0], ends])])
        learned, stops = _with_ends(once_less[codes], lengths, END)
        learned = np.concatenate([[END], learned])
        use = np.repeat(~out, lengths + 1)
        transitions = np.bincount((learned[:-1] * ALL_CLASSES + learned[1:])[use], minlength=ALL_CLASSES**2)
        values = [_planes(kind[codes].astype(np.uint8)), summed(seen > 0).astype("<i8").tobytes(), summed(base).tobytes(), summed(share).tobytes(), _planes(transitions.astype("<i8"))]
        return pa.Table.from_batches([_row(_SCORED, [[row[k]] for k in ("chunk", "doc_ids", "held", "lengths")] + [[v] for v in values])])

    lean = chunks.select("chunk", "doc_ids", "held", "lengths", "codes")
    scored = write_mart(lean.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(look_up, _SCORED), f"{folder}/scored")

    seen = _add_up(scored, "transitions", ALL_CLASSES)
    share = (seen.sum(axis=0) + PSEUDO_COUNT) / (seen.sum() + PSEUDO_COUNT * ALL_CLASSES)
    steps = np.log10((seen + TRANSITION_WEIGHT * share) / (seen.sum(axis=1, keepdims=True) + TRANSITION_WEIGHT))
    end_score = float(np.log10((texts + PSEUDO_COUNT) / floor))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.frombuffer(row["lengths"], "<i8")
                kinds, stops = _with_ends(_from_planes(row["classes"], "u1").astype(np.int64), lengths, END)
                before = np.concatenate([[END], kinds[:-1]])
                running = np.concatenate([[0.0], np.cumsum(steps[before, kinds])])
                moves = np.diff(running[np.concatenate([[0], stops + 1])])
                ids = np.frombuffer(row["doc_ids"], "<i8").reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[:, 0], mask=ids[:, 1] == 0),
                        pa.array(np.frombuffer(row["held"], bool)),
                        pa.array(lengths + 1),
                        pa.array(np.frombuffer(row["known"], "<i8") + (texts > 0)),
                        pa.array(np.full(len(ids), tokens)),
                        pa.array(np.frombuffer(row["base"], "<f8") + end_score),
                        pa.array(np.frombuffer(row["words"], "<f8") + moves),
                    ],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return scored.drop("transitions").mapInArrow(finish, schema)


def corpus_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probabilities of all documents under the class model and a plain word model."""
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))

"""Benchmark items that occur in training documents, by BM25 search and word overlap.

The items are indexed once; every passage of every document is a query. Upper
bounds rule most passages out: first words that are common among the items
cannot reach the threshold alone, then the best possible score in each block of
items is summed up. What passes is scored exactly, and items above the
threshold must share most word shingles of both their question and their answer.
In short questions and answers one changed word can undo most shingles, so there
it is enough that most words stand in their places. Marks around words do not count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .textbytes import Words, mix, slices

# Items in one index; a larger benchmark is searched with several indexes that share their word statistics.
INDEX_ITEMS = 20_000
BLOCK_ITEMS = 32
# Share of its own score that an item must reach, and of its shingles that must occur.
LEAST_SCORE = 0.5
LEAST_OVERLAP = 0.6
SHINGLE = 5
# With fewer words than this, one changed word can bring the overlap below the least.
SHORT = SHINGLE - 1 + SHINGLE / (1 - LEAST_OVERLAP)
# Words that may be missing or added between the two parts of an item.
SHIFT = 2
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
# Text bytes searched at once; a search takes several hundred bytes of memory for each.
SEARCH_BYTES = 1 << 19


def _expand(first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``first[i] + 0 .. counts[i] - 1`` for all i, and the i of each."""
    owner = np.repeat(np.arange(len(counts)), counts)
    ends = np.cumsum(counts)
    return first[owner] + np.arange(len(owner)) - (ends - counts)[owner], owner


def _sequences(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; too short at the end."""
    n = len(hashes) - size + 1
    out = np.zeros(max(n, 0), np.uint64)
    for k in range(size if n > 0 else 0):
        out = mix(out + hashes[k : k + n] + np.uint64(k + 1))
    return out


def _bare_words(texts: pa.Array) -> Words:
    words = Words(texts)
    words.trim_marks()
    return words


def _place(item: np.ndarray, passage: np.ndarray) -> int:
    """Where in the passage the item would begin, by most of its word pairs (or words, if it has one)."""
    size = min(2, len(item))
    known, at = np.unique(_sequences(passage, size), return_index=True)
    wanted = _sequences(item, size)
    if not len(known):
        return 0
    near = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    hit = np.flatnonzero(known[near] == wanted)
    begins, votes = np.unique(at[near[hit]] - hit, return_counts=True)
    return int(begins[votes.argmax()]) if len(begins) else 0


def _in_place(part: np.ndarray, passage: np.ndarray, begin: int) -> float:
    """Largest share of the part's words that stand in the passage in order from about ``begin`` on."""
    best = 0.0
    for first in range(begin - SHIFT, begin + SHIFT + 1):
        skip = max(0, -first)
        there = passage[first + skip : max(0, first + len(part))]
        best = max(best, np.count_nonzero(part[skip : skip + len(there)] == there) / len(part))
    return best


@dataclass
class ItemIndex:
    """Inverted index with impacts as shares of each item's own score."""

    item_ids: np.ndarray
    terms: np.ndarray
    common: np.ndarray
    first: np.ndarray
    items: np.ndarray
    impacts: np.ndarray
    block_first: np.ndarray
    blocks: np.ndarray
    block_impacts: np.ndarray
    parts: list[tuple[np.ndarray, np.ndarray]]
    longest: int

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Text numbers and item numbers of all verified occurrences, each pair once."""
        hashes = words.hashes()
        none = np.empty(0, np.int64), np.empty(0, np.int64)
        if not len(hashes) or not len(self.terms):
            return none
        term = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        at = np.flatnonzero(self.terms[term] == hashes)
        term = term[at]
        # Passages are two strides long, so each run of a stride's length lies inside one.
        stride = self.longest
        text = np.searchsorted(words.first, at, side="right") - 1
        counts = np.diff(words.first)
        base = np.cumsum(counts // stride + 2) - (counts // stride + 2)
        own = base[text] + (at - words.first[text]) // stride + 1
        passage, term, text = np.concatenate([own, own - 1]), np.tile(term, 2), np.tile(text, 2)
        rare = np.zeros(int(passage.max(initial=0)) + 1, bool)
        rare[passage[~self.common[term]]] = True
        use = rare[passage]
        pairs = np.unique(passage[use] * len(self.terms) + term[use])
        passage, term = np.divmod(pairs, len(self.terms))
        place, owner = _expand(self.block_first[term], np.diff(self.block_first)[term])
        n_blocks = -(-len(self.item_ids) // BLOCK_ITEMS)
        keys, inverse = np.unique(passage[owner] * n_blocks + self.blocks[place], return_inverse=True)
        alive = keys[np.bincount(inverse, self.block_impacts[place], len(keys)) >= LEAST_SCORE]
        if not len(alive):
            return none
        here = np.isin(passage, alive // n_blocks)
        passage, term = passage[here], term[here]
        place, owner = _expand(self.first[term], np.diff(self.first)[term])
        item = self.items[place]
        inside = np.isin(passage[owner] * n_blocks + item // BLOCK_ITEMS, alive)
        keys, inverse = np.unique((passage[owner] * len(self.item_ids) + item)[inside], return_inverse=True)
        found = keys[np.bincount(inverse, self.impacts[place][inside], len(keys)) >= LEAST_SCORE]
        passage, item = np.divmod(found, len(self.item_ids))
        text = np.searchsorted(base, passage, side="right") - 1
        start = words.first[text] + (passage - base[text] - 1) * stride
        kept = [
            self._overlaps(hashes[max(a, low) : min(a + 2 * stride, high)], i)
            for a, low, high, i in zip(start.tolist(), words.first[text].tolist(), words.first[text + 1].tolist(), item.tolist())
        ]
        pairs = np.unique(text[kept] * len(self.item_ids) + item[kept])
        return np.divmod(pairs, len(self.item_ids))

    def _overlaps(self, passage: np.ndarray, item: int) -> bool:
        """Whether the passage holds most of the item's question and of its answer."""
        begin = None
        done = 0
        for part in self.parts[item]:
            size = min(SHINGLE, len(part))
            if size and np.isin(_sequences(part, size), _sequences(passage, size)).mean() < LEAST_OVERLAP:
                if len(part) >= SHORT:
                    return False
                begin = _place(np.concatenate(self.parts[item]), passage) if begin is None else begin
                if _in_place(part, passage, begin + done) < LEAST_OVERLAP:
                    return False
            done += len(part)
        return True


@dataclass
class WordStatistics:
    """How many items there are and have each word, and their mean and greatest length."""

    items: int
    words: int
    longest: int
    terms: np.ndarray
    spread: np.ndarray


def count_words(texts: list[str | None] | pa.Array) -> WordStatistics:
    words = _bare_words(pa.array(texts, pa.string()) if isinstance(texts, list) else texts)
    sizes = np.diff(words.first)
    owner = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    pairs = np.unique(np.stack([words.hashes(), owner], axis=1), axis=0)
    terms, spread = np.unique(pairs[:, 0], return_counts=True)
    return WordStatistics(int((sizes > 0).sum()), int(sizes.sum()), int(sizes.max(initial=1)), terms, spread)


def benchmark_statistics(items: DataFrame) -> WordStatistics:
    """Statistics of all items; what is gathered is as large as the benchmark's vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = count_words(part.column("text"))
            figures = np.array([found.items, found.words, found.longest])
            names = pa.array(["items", "words", "longest"] + ["term"] * len(found.terms))
            terms = np.concatenate([np.zeros(3, np.int64), found.terms.view(np.int64)])
            yield pa.RecordBatch.from_arrays([names, pa.array(terms), pa.array(np.concatenate([figures, found.spread]))], ["name", "term", "n"])

    counted = items.select("text").mapInArrow(count, "name string, term long, n long").groupBy("name", "term")
    table = counted.agg(F.sum("n").alias("total"), F.max("n").alias("most")).toArrow()
    one = {r["name"]: r for r in table.filter(pa.compute.not_equal(table["name"], "term")).to_pylist()}
    terms = table.filter(pa.compute.equal(table["name"], "term"))
    if not one:
        return WordStatistics(0, 0, 1, np.empty(0, np.uint64), np.empty(0, np.int64))
    keys, spread = terms["term"].to_numpy().view(np.uint64), terms["total"].to_numpy()
    order = np.argsort(keys)
    return WordStatistics(one["items"]["total"], one["words"]["total"], one["longest"]["most"], keys[order], spread[order])


def build_index(item_ids: list, texts: list[str | None], known: WordStatistics | None = None) -> ItemIndex:
    """Index items by their words. The last sentence of an item counts as its answer.

    ``known`` has the statistics of all items, if these are only a part of them.
    Items without words are left out, since nothing could match them.
    """
    known = known or count_words(texts)
    words = Words(pa.array(texts, pa.string()))
    sentence_ends = words.ends[np.isin(words.data[words.ends - 1], list(b".?!"))]
    words.trim_marks()
    # Numbers of the words that follow the end of a sentence.
    begins_sentence = np.unique(np.searchsorted(words.starts, sentence_ends))
    hashes = words.hashes()
    sizes = np.diff(words.first)
    used = np.flatnonzero(sizes)
    owner = np.repeat(np.arange(len(texts)), sizes)
    terms, coded = np.unique(hashes, return_inverse=True)
    number = np.cumsum(sizes > 0) - 1
    pairs, counts = np.unique(coded * max(1, len(used)) + number[owner], return_counts=True)
    term, item = np.divmod(pairs, max(1, len(used)))
    spread = known.spread[np.searchsorted(known.terms, terms)]
    rarity = np.log(1 + (known.items - spread + 0.5) / (spread + 0.5))
    norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * sizes[used] / max(1.0, known.words / max(1, known.items)))
    impact = rarity[term] * counts * (SATURATION + 1) / (counts + norm[item])
    impact /= np.bincount(item, impact, len(used))[item] if len(item) else 1.0
    keys, inverse = np.unique(term * (len(used) + 1) + item // BLOCK_ITEMS, return_inverse=True)
    best = np.zeros(len(keys))
    np.maximum.at(best, inverse, impact)
    block_term, blocks = np.divmod(keys, len(used) + 1)
    # Words that cannot reach the threshold even if a passage has all of them.
    highest = np.zeros(len(terms))
    np.maximum.at(highest, term, impact)
    order = np.argsort(highest)
    common = np.zeros(len(terms), bool)
    common[order[np.cumsum(highest[order]) < LEAST_SCORE]] = True
    parts = []
    for i in used:
        a, b = words.first[i], words.first[i + 1]
        last = np.searchsorted(begins_sentence, b) - 1
        cut = begins_sentence[last] if last >= 0 and begins_sentence[last] > a else b
        parts.append((hashes[a:cut], hashes[cut:b]))
    edges = np.arange(len(terms) + 1)
    return ItemIndex(
        np.array(item_ids, dtype=object)[used], terms, common, np.searchsorted(term, edges), item, impact,
        np.searchsorted(block_term, edges), blocks, best, parts, known.longest,
    )


def indexes(benchmark: DataFrame, size: int = INDEX_ITEMS) -> Iterator[ItemIndex]:
    """Indexes of at most ``size`` items each; items without an id or text are left out.

    An item has the same score in a passage whichever items share its index.
    """
    ids, texts = [], []
    rows = benchmark.filter("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text").distinct()
    known = benchmark_statistics(rows)
    for row in rows.toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        if len(ids) == size:
            yield build_index(ids, texts, known)
            ids, texts = [], []
    if ids:
        yield build_index(ids, texts, known)


def search_parts(batches: Iterable[pa.RecordBatch], index: ItemIndex) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """The batches in small parts, each with the text and item numbers that ``ItemIndex.search`` finds."""
    for part in slices(batches, size=SEARCH_BYTES):
        yield part, *index.search(_bare_words(part.column("text")))


def contaminated(docs: DataFrame, benchmark: DataFrame, index_items: int = INDEX_ITEMS) -> DataFrame:
    """``doc_id`` and ``item_id`` of every benchmark item found in a document, each pair once.

    Null texts hold no item. Repeated rows of either table change nothing.
    """
    found = None
    for index in indexes(benchmark, index_items):

        def search(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for part, text, item in search_parts(batches, index):
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(text)), pa.array(index.item_ids[item], pa.int64())], ["doc_id", "item_id"])

        one = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, "doc_id long, item_id long")
        found = one if found is None else found.union(one)
    if found is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long")
    return found.distinct()


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item occurs, with all their columns; null texts and repeated rows stay."""
    for index in indexes(benchmark):

        def clean(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for part, text, _ in search_parts(batches, index):
                keep = np.ones(len(part), bool)
                keep[text] = False
                yield part.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def corpus_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in the documents table."""
    return contaminated(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))

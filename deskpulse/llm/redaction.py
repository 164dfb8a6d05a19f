"""Personal data in texts: exact patterns, and more spans chosen by boosted trees.

Four patterns with their checks give the base spans. Wider patterns propose
further, overlapping spans; boosted trees judge them by format and context, and
a threshold per kind, calibrated on held-out candidates, selects those that are
redacted too. Trees learn wider forms from confirmed spans that are rewritten in
their own contexts, and what to leave from numbers that only look like such data.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .boosting import BoostedTrees, fit_trees, threshold_for_precision
from .textbytes import slices

KINDS = ("email", "ip", "card", "phone")
BASE = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
# Wider forms: spelled-out signs, other separators, no country code. For emails, what follows the sign.
WIDER = {
    "email": re.compile(r" ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]{2,63})+"),
    "ip": re.compile(r"(?<![0-9])[0-9]{1,3}(?: ?(?:\.|\[\.\]|\(\.\)) ?[0-9]{1,3}){3}(?![0-9])"),
    "card": re.compile(r"(?<![0-9])[0-9](?:[\x20./_-]{0,2}[0-9]){11,18}(?![0-9])"),
    "phone": re.compile(r"(?:\+|00)?[0-9(][\x20()./0-9-]{7,18}[0-9]"),
}
# How confirmed spans are written in wider forms: pairs of signs to replace and their replacements.
REWRITTEN = {
    "email": [{"@": at, ".": dot} for at, dot in ((" (at) ", "."), ("(at)", "(dot)"), (" [at] ", " [dot] "), (" @ ", "."), ("[at]", "."), (" (at) ", " (dot) "))],
    "ip": [{".": dot} for dot in ("[.]", "(.)", " . ", " [.] ", ". ", " (.) ")],
    "card": ["/", ".", "_", " - ", "  ", "--"],
    "phone": [{"+": ""}, {"+": "00"}, {"+": "", " ": "/"}, {"+": "", " ": "-"}, {"+": "00", " ": "."}, {"+": "", "-": " "}],
}
_DATE = re.compile(r"(?:[0-9]{4}[./-][0-9]{1,2}[./-][0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4})(?![0-9])")
# Parts of the exact patterns, so that long runs are read only once.
_MAIL_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_AT_SIGN = re.compile(r"@|\(at\)|\[at\]")
# Documents looked at for fitting at most, and candidates used from them.
TRAINING_DOCUMENTS = 20_000
TRAINING_CANDIDATES = 20_000
PRECISION = 0.99

Span = tuple[int, int, int]  # start, kind number, end


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))
    digits = "".join(c for c in found if c.isdigit())
    return 9 <= len(digits) <= 15 if kind == "phone" else 12 <= len(digits) <= 19 and passes_luhn(digits)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of the email pattern, looked for from each at sign."""
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        name = len(before) - len(before.rstrip(_MAIL_CHARACTERS))
        host = _HOST.match(text, at + 1) if name else None
        done = host.end() if host else at + 1
        if host:
            yield at - name, done
        at = text.find("@", done)


def _ips(text: str) -> Iterator[tuple[int, int]]:
    """Matches of the address pattern: each four numbers of a dotted row in turn."""
    for row in _DOTTED.finditer(text):
        if row[0].count(".") >= 3:
            numbers = [(m.start(), m.end()) for m in re.finditer("[0-9]+", row[0])]
            for first in range(0, len(numbers) - 3, 4):
                yield row.start() + numbers[first][0], row.start() + numbers[first + 3][1]


def base_spans(text: str) -> list[Span]:
    """Spans of the four exact patterns that pass their checks, by start, then kind."""
    found: list[Span] = [(start, 0, end) for start, end in _emails(text)]
    found += [(start, 1, end) for start, end in _ips(text) if _valid("ip", text[start:end])]
    found += [(m.start(), 2, m.end()) for m in BASE["card"].finditer(text) if m.end() - m.start() >= 12 and _valid("card", m[0])]
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in BASE["phone"].finditer(text) if _valid("phone", m[0])]
    return sorted(found)


def candidates(text: str) -> list[Span]:
    """Spans that look like personal data at all; they may overlap each other and base spans."""
    found = []
    for sign in _AT_SIGN.finditer(text):
        end = sign.start() - text.endswith(" ", 0, sign.start())
        before = text[max(0, end - 64) : end]
        name = len(before) - len(before.rstrip(_MAIL_CHARACTERS))
        host = WIDER["email"].match(text, sign.end()) if name else None
        if host:
            found.append((end - name, 0, host.end()))
    for number in (1, 2, 3):
        found += [(m.start(), number, m.end()) for m in WIDER[KINDS[number]].finditer(text)]
    return found


def rewritten(kind: str, found: str) -> list[str]:
    """A confirmed span in all wider forms of its kind."""
    if kind == "card":
        digits = "".join(c for c in found if c.isdigit())
        return [sign.join(digits[i : i + 4] for i in range(0, len(digits), 4)) for sign in REWRITTEN[kind]]
    if kind == "email":
        name, _, host = found.partition("@")
        return [name + signs["@"] + host.replace(".", signs["."]) for signs in REWRITTEN[kind]]
    return ["".join(signs.get(c, c) for c in found) for signs in REWRITTEN[kind]]


def _only_looks_alike(kind: str, found: str) -> bool:
    """Whether a candidate cannot be such data: it fails the checks, or is a date or a plain number."""
    if kind == "email":
        return not any(c.isalpha() for c in re.split(r"[.)\]]", found)[-1])
    if kind == "ip":
        return any(int(part) > 255 for part in re.findall("[0-9]+", found))
    return not _valid(kind, found) or kind == "phone" and (found.isdigit() or bool(_DATE.match(found)))


def examples(text: str) -> Iterator[tuple[list[int], int, bool]]:
    """Descriptions of wider forms and of look-alikes, whether right, and whether held out.

    All forms of one value are held out together. Candidates that could be
    either are left out.
    """
    base = base_spans(text)
    held = lambda found: zlib.crc32(found.encode("utf-8", "replace")) % 3 == 0
    for start, kind, end in base:
        before, after = text[max(0, start - 80) : start], text[end : end + 80]
        for form in rewritten(KINDS[kind], text[start:end]):
            span = len(before), kind, len(before) + len(form)
            changed = before + form + after
            if span in candidates(changed):
                yield describe(changed, span), 1, held(text[start:end])
    for span in candidates(text):
        found = text[span[0] : span[2]]
        if _only_looks_alike(KINDS[span[1]], found) and not any(b[0] < span[2] and span[0] < b[2] for b in base):
            yield describe(text, span), 0, held(found)


def describe(text: str, span: Span) -> list[int]:
    """Format and context of a candidate as small integers."""
    start, kind, end = span
    found = text[start:end]
    groups = [len(g) for g in re.findall(r"[0-9]+", found)]
    digits = "".join(c for c in found if "0" <= c <= "9")
    before, after = text[max(0, start - 24) : start], text[end : end + 8]
    return [
        kind,
        end - start,
        len(digits),
        len(groups),
        max(groups, default=0),
        groups[0] if groups else 0,
        found.count("."),
        found.count("-"),
        found.count(" "),
        found.count("(") + found.count("["),
        "@" in found,
        found.startswith("+"),
        12 <= len(digits) <= 19 and passes_luhn(digits),
        all(int(g[-4:]) <= 255 for g in re.findall(r"[0-9]+", found)),
        before[-1:].isalnum(),
        after[:1].isalnum(),
        bool(re.search(r"(?i)mail|phone|tel|call|card|visa|addr|ip\b", before)),
    ]


@dataclass
class SpanModel:
    """Trees and the least score that selects a candidate, by kind."""

    trees: BoostedTrees | None
    thresholds: np.ndarray

    def more_spans(self, text: str, base: list[Span]) -> list[Span]:
        """Selected candidates that touch no base span and not each other."""
        if self.trees is None:
            return []
        free = []
        at = 0
        for span in sorted(candidates(text)):
            while at < len(base) and max(base[at][2], base[at][0]) <= span[0]:
                at += 1
            if all(b[2] <= span[0] or b[0] >= span[2] for b in base[max(0, at - 4) : at + 4]):
                free.append(span)
        if not free:
            return []
        score = self.trees.score(np.array([describe(text, s) for s in free], np.float64))
        chosen: list[Span] = []
        end = 0
        for span, value in zip(free, score):
            if value >= self.thresholds[span[1]] and span[0] >= end:
                chosen.append(span)
                end = span[2]
        return chosen


def fit_spans(docs: DataFrame, documents: int = TRAINING_DOCUMENTS, limit: int = TRAINING_CANDIDATES) -> SpanModel:
    """Fit on the candidates of at most about ``documents`` documents, chosen by a hash of their text."""
    total = docs.count()
    every = max(1, -(-total // documents))
    sample = docs.select("text").filter(F.pmod(F.xxhash64("text"), F.lit(every)) == 0)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows, right, held = [], [], []
            for text in part.column("text").to_pylist():
                for row, is_right, is_held in examples(text or ""):
                    rows.append([int(v) for v in row])
                    right.append(int(is_right))
                    held.append(is_held)
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.int64())), pa.array(right, pa.int64()), pa.array(held, pa.bool_())], ["x", "y", "held"])

    # Examples are chosen by their hash, so the model does not depend on how rows are dealt.
    found = sample.mapInArrow(collect, "x array<long>, y long, held boolean").orderBy(F.xxhash64("x", "y", "held"), "x", "y", "held").limit(limit).toArrow()
    if not found.num_rows:
        return SpanModel(None, np.full(len(KINDS), np.inf))
    x = np.array(found["x"].to_pylist(), np.float64)
    y = found["y"].to_numpy().astype(np.float64)
    held = found["held"].to_numpy()
    if held.all() or y[~held].min() == y[~held].max():
        return SpanModel(None, np.full(len(KINDS), np.inf))
    trees = fit_trees(x[~held], y[~held])
    score = trees.score(x[held])
    kind = x[held, 0]
    thresholds = [threshold_for_precision(score[kind == k], y[held][kind == k], PRECISION) for k in range(len(KINDS))]
    return SpanModel(trees, np.array(thresholds))


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Counts of base spans by kind, their checksum, and all spans of every whole text.

    A null text counts as empty. Spans are ``kind:start:end`` in code points.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            counts, sums, listed = [], [], []
            for text in part.column("text").to_pylist():
                base = base_spans(text or "")
                counts.append([sum(s[1] == k for s in base) for k in range(len(KINDS))])
                sums.append(hashlib.sha256(_listed(base).encode()).hexdigest())
                listed.append(_listed(sorted(base + model.more_spans(text or "", base))))
            numbers = np.array(counts, np.int64).reshape(-1, len(KINDS))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(c) for c in numbers.T), pa.array(sums), pa.array(listed)],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"],
            )

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(find, schema)


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlaps are replaced once."""
    out, at = [], 0
    for start, kind, end in sorted(spans):
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_documents(docs: DataFrame, model: SpanModel) -> DataFrame:
    """The documents with all found spans replaced in ``text``; ``n_chars`` follows the new text."""
    names = docs.columns

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = []
            for text in part.column("text").to_pylist():
                base = base_spans(text or "")
                spans = base + model.more_spans(text or "", base)
                texts.append(redact(text, spans) if spans else text)
            columns = dict(zip(names, part.columns))
            columns["text"] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(list(columns.values()), names)

    redacted = docs.mapInArrow(replace, docs.schema)
    if "n_chars" in names:
        redacted = redacted.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text")).cast(docs.schema["n_chars"].dataType))
    return redacted.select(*names)


def corpus_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of all documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return find_personal_data(docs, fit_spans(docs))

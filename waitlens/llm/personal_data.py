"""Personal data by fixed patterns and a conditional random field.

The patterns find e-mail addresses, IP addresses, payment cards and phone numbers
in their usual form.  A linear-chain conditional random field learns from a small
table of labelled lines what such data and the words around it look like, and adds
spans that the patterns miss.  Its features are the shapes of a word and of its
neighbours; lines are decoded side by side with the Viterbi algorithm.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from ipaddress import ip_address
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waitlens.llm.common import map_batches, text_slices
from waitlens.llm.labelled_lines import parsed

KINDS = ("email", "ip", "card", "phone")
#: Labels of words: none, or one of KINDS.
LABELS = len(KINDS) + 1
#: Hash buckets of word shapes; a word sees its own shape and those of its neighbours.
SHAPES = 4096
#: What makes a shape of a word, in this order: pattern, replacement.
SHORTENED = (
    ("^[0-9A-Fa-f]{0,4}(:[0-9A-Fa-f]{0,4}){3,7}$", ":"), ("[.,;:!?]+$", ""), (r"\p{Lu}{2,}", "A"), (r"\p{L}{2,}", "a"),
    (r"^(\(?)0", r"\1o"), ("[0-9]", "9"), ("9{5,}", "99999"))
#: Labelled lines that the model learns from, at most.
TRAINING_LINES = 2000

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: Stretches that can hold one of the patterns below; no match reaches beyond them.
NUMBERS = re.compile(r"[+0-9][\x20().+0-9-]{6,}+")
#: A match never starts inside a run of digits, as it would have started with the run.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: What stands for an at sign in addresses, also of those who hide them from programs.
AT_SIGN = re.compile(r"@|[\[(] ?at ?[\])]", re.IGNORECASE)

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                                  T.StructField("kind", T.StringType())]))
ARROW_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))


class Field(NamedTuple):
    """Scores of a label for the shapes before, at and after a word, and of each label after another."""

    shapes: np.ndarray
    steps: np.ndarray


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def is_sound(kind: str, text: str) -> bool:
    """Whether a match of a number pattern can be such a number."""
    digits = "".join(c for c in text if c in "0123456789")
    if kind == "ip":
        return all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return 10 <= len(digits) <= 15


def email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Every match of an address: what stands before an at sign, and a domain after it.

    Each sign is looked at once, so the time is in proportion to the text.
    """
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_CHARS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, order of kind, end) of every match of the fixed patterns."""
    found = [(start, 0, end) for start, end in email_spans(text)]
    for stretch in NUMBERS.finditer(text):
        for order, pattern in ((1, IP), (2, CARD), (3, PHONE)):
            found += [(m.start(), order, m.end()) for m in pattern.finditer(text, *stretch.span()) if is_sound(KINDS[order], m[0])]
    return sorted(found)


def word_shapes(words: pa.Array) -> np.ndarray:
    """Bucket of each word's shape: letters as a or, for capitals, A; digits as 9; runs of either shortened.

    Hexadecimal groups between colons, as in IPv6, have a shape of their own.  A leading zero stays,
    as phone numbers often have one, and a stop at the end goes.
    """
    shapes = pc.utf8_slice_codeunits(words, 0, 64)
    for pattern, short in SHORTENED:
        shapes = pc.replace_substring_regex(shapes, pattern, short)
    shapes = shapes.dictionary_encode()
    buckets = [crc32(shape.encode()) % (SHAPES - 1) + 1 for shape in shapes.dictionary.to_pylist()]
    return np.array(buckets, np.int64)[shapes.indices.to_numpy(zero_copy_only=False)]


class Words(NamedTuple):
    """Words of joined texts: code, start and end of each, and the first word of each line; code -1 is a line's end."""

    shapes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    lines: np.ndarray


def split_words(joined: str) -> Words:
    """Words between spaces; line feeds and the zero characters between texts end a line."""
    marked = joined.replace("\0", "\n").replace("\n", " \n ")
    words = pc.split_pattern(pa.array([marked]), " ").flatten().dictionary_encode()
    distinct = words.dictionary.to_pylist()
    codes = words.indices.to_numpy(zero_copy_only=False)
    sizes = np.fromiter(map(len, distinct), np.int64, len(distinct))[codes]
    breaks = codes == (distinct.index("\n") if "\n" in distinct else -1)
    # Every word but those next to a line's end is followed by a space of its own.
    gap = ~(breaks | np.append(breaks[1:], True))
    starts = np.cumsum(sizes + gap) - sizes - gap
    shapes = word_shapes(words.dictionary)[codes]
    kept = ~breaks & (sizes > 0)
    line = np.cumsum(breaks)[kept]
    return Words(shapes[kept], starts[kept], (starts + sizes)[kept], np.flatnonzero(np.diff(line, prepend=-1)))


def word_scores(field: Field, words: Words) -> np.ndarray:
    """Each word's score for every label; the shape beyond a line's end is 0."""
    first = np.zeros(len(words.shapes) + 1, bool)
    first[words.lines] = True
    first[-1] = True
    before = np.where(first[:-1], 0, np.concatenate(([0], words.shapes[:-1])))
    after = np.where(first[1:], 0, np.append(words.shapes[1:], 0))
    return field.shapes[0][before] + field.shapes[1][words.shapes] + field.shapes[2][after]


def quiet_shapes(field: Field) -> np.ndarray:
    """Shapes that cannot get a label in a line of only such shapes, whatever their order.

    There, no label gains more by its steps than any word loses by having it.
    """
    lead = (field.shapes[:, :, :1] - field.shapes[:, :, 1:]).min(axis=2)
    gain = field.steps - field.steps[0, 0]
    needed = max(gain[1:, 1:].max(), max(gain[0, 1:].max(), 0) + max(gain[1:, 0].max(), 0))
    quiet = lead[1] > 0
    while quiet.any():
        near = np.append(np.flatnonzero(quiet), 0)
        left = quiet & (lead[1] + lead[0][near].min() + lead[2][near].min() > needed)
        if (left == quiet).all():
            break
        quiet = left
    return quiet


def decode(field: Field, words: Words) -> np.ndarray:
    """The best label of every word, for whole lines at once; lines of quiet shapes have no labels."""
    labels = np.zeros(len(words.shapes), np.int8)
    if not len(labels):
        return labels
    loud = ~np.logical_and.reduceat(quiet_shapes(field)[words.shapes], words.lines)
    sizes = np.diff(words.lines, append=len(labels))
    taken = np.repeat(loud, sizes)
    sizes = sizes[loud]
    labels[taken] = best_labels(field, Words(words.shapes[taken], words.starts[taken], words.ends[taken], np.cumsum(sizes) - sizes))
    return labels


def best_labels(field: Field, words: Words) -> np.ndarray:
    """The Viterbi algorithm over all lines side by side."""
    scores, count = word_scores(field, words), len(words.shapes)
    sizes = np.diff(words.lines, append=count)
    order = np.argsort(-sizes, kind="stable")
    lines, sizes = words.lines[order], sizes[order]
    came_from = np.zeros((count, LABELS), np.int8)
    best = scores[lines]
    for step in range(1, int(sizes[0]) if len(sizes) else 0):
        going = int(np.searchsorted(-sizes, -step))  # lines longer than step come first
        ways = best[:going, :, None] + field.steps
        came_from[lines[:going] + step] = ways.argmax(axis=1)
        best[:going] = ways.max(axis=1) + scores[lines[:going] + step]
    ends = best.argmax(axis=1)
    labels = np.zeros(count, np.int8)
    for step in range(int(sizes[0]) - 1 if len(sizes) else -1, -1, -1):
        going = int(np.searchsorted(-sizes, -step))
        labels[lines[:going] + step] = ends[:going]
        if step:
            ends[:going] = came_from[lines[:going] + step, ends[:going]]
    return labels


def log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def train(lines: list[str], spans: list[list[tuple[int, int, str]]], passes: int = 40) -> Field:
    """Fit on labelled lines by the likelihood of their labels, with adaptive gradient steps."""
    field = Field(np.zeros((3, SHAPES, LABELS)), np.zeros((LABELS, LABELS)))
    words = split_words("\n".join(lines))
    if not len(words.shapes):
        return field
    truth, at = np.zeros(len(words.shapes), np.int64), 0
    for line, own in zip(lines, spans, strict=True):
        for start, end, kind in own:
            truth[(words.starts < at + end) & (words.ends > at + start)] = KINDS.index(kind) + 1
        at += len(line) + 1
    sizes = np.diff(words.lines, append=len(truth))
    there = np.arange(sizes.max()) < sizes[:, None]
    place = np.where(there, words.lines[:, None] + np.arange(sizes.max()), 0)
    first = np.zeros(len(truth) + 1, bool)
    first[words.lines] = first[-1] = True
    seen = (np.where(first[:-1], 0, np.concatenate(([0], words.shapes[:-1]))), words.shapes,
            np.where(first[1:], 0, np.append(words.shapes[1:], 0)))
    follows = np.flatnonzero(~first[:-1])
    squares = Field(np.full_like(field.shapes, 1e-8), np.full_like(field.steps, 1e-8))
    for _ in range(passes):
        scores = word_scores(field, words)[place]
        forward, backward = scores.copy(), np.zeros_like(scores)
        for step in range(1, scores.shape[1]):
            moved = log_sum(forward[:, step - 1, :, None] + field.steps, 1) + scores[:, step]
            forward[:, step] = np.where(there[:, step, None], moved, forward[:, step - 1])
        for step in range(scores.shape[1] - 2, -1, -1):
            moved = log_sum(field.steps + (scores[:, step + 1] + backward[:, step + 1])[:, None, :], 2)
            backward[:, step] = np.where(there[:, step + 1, None], moved, 0.0)
        total = log_sum(forward[:, -1], 1)
        chance = np.exp(forward + backward - total[:, None, None])[there]
        chance[np.arange(len(truth)), truth] -= 1
        joint = forward[:, :-1, :, None] + field.steps + (scores + backward)[:, 1:, None, :] - total[:, None, None, None]
        steps = np.exp(joint[there[:, 1:]]).sum(axis=0)
        np.subtract.at(steps, (truth[follows - 1], truth[follows]), 1)
        shapes = np.zeros_like(field.shapes)
        for side, codes in enumerate(seen):
            np.add.at(shapes[side], codes, chance)
        for value, slope, square in ((field.shapes, shapes + 0.01 * field.shapes, squares.shapes), (field.steps, steps, squares.steps)):
            square += slope ** 2
            value -= 0.5 * slope / np.sqrt(square)
    return field


def labelled_table(spark: SparkSession) -> DataFrame:
    """The lines labelled by hand, as a table (line, spans)."""
    rows = [(line, [{"start": start, "end": end, "kind": kind} for start, end, kind in spans]) for line, spans in parsed()]
    return spark.createDataFrame(rows, T.StructType([T.StructField("line", T.StringType()), T.StructField("spans", SPANS)]))


def fit(labelled: DataFrame) -> Field:
    """Train on a labelled table of at most TRAINING_LINES rows (line, spans)."""
    rows = sorted(labelled.select("line", "spans").limit(TRAINING_LINES).collect())
    return train([r["line"] for r in rows], [[(s["start"], s["end"], s["kind"]) for s in r["spans"]] for r in rows])


def plausible(kind: str, text: str) -> bool:
    """Whether words that the field labels can hold such data at all."""
    if kind == "email":
        return AT_SIGN.search(text, 1, len(text) - 1) is not None
    if kind == "ip":
        try:
            return bool(ip_address(text))
        except ValueError:
            return False
    if kind == "card":
        return is_sound("card", text)
    # Numbers in a row are no phone number unless something marks them as one.
    return 9 <= sum(c in "0123456789" for c in text) <= 15 and (text[0] in "+(0" or any(c in text for c in "-./") or text.count(" ") == 2)


def field_spans(field: Field, joined: str) -> list[tuple[int, int, int]]:
    """(start, order of kind, end) of runs of words with one label, without the punctuation around them."""
    words = split_words(joined)
    labels = decode(field, words)
    marked = np.flatnonzero(labels)
    line = np.searchsorted(words.lines, marked, side="right")
    new = (np.diff(marked, prepend=-9) != 1) | (np.diff(labels[marked], prepend=0) != 0) | (np.diff(line, prepend=-1) != 0)
    heads = np.flatnonzero(new)
    found = []
    for first, last in zip(marked[heads].tolist(), marked[np.append(heads[1:], len(marked)) - 1].tolist() if len(heads) else [], strict=True):
        start, end, kind = int(words.starts[first]), int(words.ends[last]), int(labels[first]) - 1
        while start < end and not (joined[start].isalnum() or joined[start] in "+("):
            start += 1
        while start < end and not joined[end - 1].isalnum():
            end -= 1
        if joined.startswith("(", start, end) and ")" not in joined[start:end]:
            start += 1
        if start < end and plausible(KINDS[kind], joined[start:end]):
            found.append((start, kind, end))
    return found


def find_personal_data(docs: DataFrame, field: Field, text: str = "text") -> DataFrame:
    """``docs`` with ``basic_spans`` of the fixed patterns and ``personal_spans`` with those that the field adds.

    Spans have start, end (exclusive, in code points) and kind, and come by start.  Added
    spans never overlap basic ones.  A null text has none.  All other columns are kept,
    and older columns of these two names are replaced.
    """
    names = [c for c in docs.columns if c not in ("basic_spans", "personal_spans")]
    docs = docs.select(*[docs[c] for c in names], F.coalesce(docs[text], F.lit("")).alias("__body"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "__body", most=3 << 20):
            texts = [t.replace("\0", "\1") for t in batch.column("__body").to_pylist()]
            joined = "\0".join(texts)
            bounds = np.cumsum([0, *(len(t) + 1 for t in texts)]).tolist()
            basic = pattern_spans(joined)
            starts = [s for s, _, _ in basic]
            reach = np.maximum.accumulate([0, *(e for _, _, e in basic)]).tolist()
            added = [x for x in field_spans(field, joined) if reach[bisect_right(starts, x[2] - 1)] <= x[0]]
            columns = []
            for spans in (basic, sorted(basic + added)):
                rows: list[list[dict]] = [[] for _ in texts]
                for start, kind, end in spans:
                    row = bisect_right(bounds, start) - 1
                    rows[row].append({"start": start - bounds[row], "end": end - bounds[row], "kind": KINDS[kind]})
                columns.append(pa.array(rows, ARROW_SPANS))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names=[*names, "basic_spans", "personal_spans"])

    schema = T.StructType([*docs.schema.fields[:-1], T.StructField("basic_spans", SPANS), T.StructField("personal_spans", SPANS)])
    return map_batches(docs, run, schema)


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans the first counts."""

    def step(done: Column, span: Column) -> Column:
        later = span["start"] >= done["at"]
        between = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        out = F.when(later, F.concat(done["out"], between, F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))

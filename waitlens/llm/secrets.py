"""Secret scanning through a trigram index.

Every rule is a regular expression.  The trigrams that any match must hold form a
Boolean query; an inverted index of those trigrams names the documents worth
looking at, and only they are searched with the expression.  A rule whose matches
need no trigram, such as a run of hexadecimal digits, searches every document.
"""

from __future__ import annotations

from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A kind of secret: matches count if the given group has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

SPAN = "array<struct<start:int,kind_order:int,end:int,kind:string>>"


def trigram_query(pattern: str) -> set[frozenset[str]] | None:
    """Alternatives of lower-case trigrams: a text with a match holds all trigrams of at least one of them.

    None if a match can do without any trigram.
    """

    def add(way: tuple[frozenset[str], str], char: str) -> tuple[frozenset[str], str]:
        run = way[1] + char.lower()
        return way[0] | ({run[-3:]} if len(run) > 2 else set()), run[-2:]

    def walk(items, ways: set) -> set:
        for kind, of in items:
            name = str(kind)
            if name == "LITERAL":
                ways = {add(way, chr(of)) for way in ways}
            elif name == "IN" and len(of) < 8 and all(str(k) == "LITERAL" for k, _ in of):
                ways = {add(way, chr(c)) for way in ways for _, c in of}
            elif name == "SUBPATTERN":
                ways = walk(of[3], ways)
            elif name == "BRANCH":
                ways = {way for branch in of[1] for way in walk(branch, ways)}
            elif name.endswith("REPEAT") and of[0]:
                ways = {(grams, "") for grams, _ in walk(of[2], ways)}
            else:  # what stands here may be missing or can be much: the next run starts anew
                ways = {(grams, "") for grams, _ in ways}
        return ways

    ways = {grams for grams, _ in walk(_parser.parse(pattern), {(frozenset(), "")})}
    return None if frozenset() in ways else {w for w in ways if not any(other < w for other in ways)}


def trigram_postings(docs: DataFrame, doc_id: Column, text: Column, trigrams: list[str]) -> DataFrame:
    """The inverted index: one row (trigram, doc_id) for each of ``trigrams`` that a document holds in any case."""
    lowered = docs.select(doc_id.alias("doc_id"), F.lower(text).alias("text"))
    held = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select("doc_id", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, doc_id: Column, text: Column, rules: tuple[Rule, ...]) -> DataFrame:
    """(doc_id, kinds): the rules whose trigram query each document meets, for rules that have one."""
    wanted = [(rule.kind, way, trigram, 1 << bit, (1 << len(grams)) - 1)
              for rule in rules for way, grams in enumerate(sorted(map(sorted, trigram_query(rule.pattern) or ())))
              for bit, trigram in enumerate(grams)]
    trigrams = sorted({trigram for _, _, trigram, _, _ in wanted})
    query = docs.sparkSession.createDataFrame(wanted, "kind string, way int, trigram string, bit long, all_bits long")
    # The queries have a few dozen rows, set by the rules.
    hits = trigram_postings(docs, doc_id, text, trigrams).join(F.broadcast(query), "trigram")
    met = hits.groupBy("doc_id", "kind", "way", "all_bits").agg(F.bit_or("bit").alias("bits")).where("bits = all_bits")
    return met.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def rule_spans(text: Column, rule: Rule, order: int) -> Column:
    """Every match of the rule, leftmost first and without overlap, in code points with an exclusive end."""
    pattern = F.lit(rule.pattern)
    # The text between matches and the matches take turns; their lengths give the positions.
    turns = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))

    def step(done: Column, turn: Column) -> Column:
        start = done["at"] + F.length(turn["gap"])
        end = start + F.coalesce(F.length(turn["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("kind_order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        spans = F.when(F.length(turn["value"]) >= rule.least, F.array_append(done["spans"], span)).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    none = F.array().cast(SPAN)
    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secret_spans``: start, end and kind of every secret, by start and then rule order.

    A null text has none.  Rows that share an id are searched each for itself, and all
    other columns are kept; an older column of the name ``secret_spans`` is replaced.
    """
    found = candidates(docs, docs[doc_id], docs[text], rules)
    found = found.select(F.col("doc_id").alias("__id"), F.col("kinds").alias("__kinds")).hint("shuffle_hash")
    joined = docs.join(found, docs[doc_id].eqNullSafe(F.col("__id")), "left")
    body, none = F.coalesce(docs[text], F.lit("")), F.array().cast(SPAN)
    kinds = []
    for order, rule in enumerate(rules):
        worth = F.array_contains("__kinds", rule.kind) if trigram_query(rule.pattern) else body.rlike(rule.pattern)
        kinds.append(F.when(worth, rule_spans(body, rule, order)).otherwise(none))
    spans = F.array_sort(F.concat(*kinds))
    kept = [docs[c] for c in docs.columns if c != "secret_spans"]
    return joined.select(*kept, spans.alias("secret_spans"))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every span of ``find_secrets`` replaced by ``mark``; overlapping spans become one mark."""

    def step(done: Column, span: Column) -> Column:
        starts_later = span["start"] >= done["at"]
        between = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        out = F.when(starts_later, F.concat(done["out"], between, F.lit(mark))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    cleaned = F.aggregate(spans, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cleaned).otherwise(text)

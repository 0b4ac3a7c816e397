"""Secrets in texts, found through an inverted index of trigrams.

Each rule is a regular expression. What every match must contain gives a Boolean query over
trigrams. The index holds, for each trigram of any query, the documents that contain it. Posting
lists are intersected to find a rule's candidates, and only those are searched with the expression.
A rule whose matches share no trigram searches every text. All of it is built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm.rows import documents, written
from mailsift.llm.trigram_queries import trigram_query
from mailsift.session import broadcast_if_small


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters are secrets of this kind."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# The first three rules are general; the others know the formats of single issuers.
GENERAL_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
ISSUER_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("code_host", r"(ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment", r"(sk|rk)_live_[A-Za-z0-9]{16,}"),
    Rule("bearer", r"(?i:authorization:\x20*bearer)\x20+[A-Za-z0-9+/_.=~-]{16,}"),
    Rule("url_login", r"[a-z][a-z0-9+.-]{1,12}://[^\x20\x09-\x0D/:@]{1,64}:[^\x20\x09-\x0D/:@]{3,64}@"),
)
RULES = GENERAL_RULES + ISSUER_RULES


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Posting lists as rows (``trigram``, ``doc_id``) for the trigrams that any query asks for."""
    found = F.array_compact(F.array(*(F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in trigrams)))
    return docs.select("doc_id", F.lower("text").alias("folded")).select("doc_id", F.explode(found).alias("trigram"))


def candidates(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``doc_id`` and ``_rules``, the kinds whose trigram query the document meets."""
    met = [
        F.when(reduce(Column.__or__, (_holds(clause) for clause in trigram_query(rule.pattern))), F.lit(rule.kind))
        for rule in rules
    ]
    postings = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("trigrams"))
    return postings.select("doc_id", F.array_compact(F.array(*met)).alias("_rules")).where(F.size("_rules") > 0)


def _holds(clause: frozenset[str]) -> Column:
    return F.size(F.array_intersect("trigrams", F.array(*map(F.lit, sorted(clause))))) == len(clause)


SPANS = "array<struct<start:int,order:int,end:int,kind:string,counted:int>>"


def no_spans() -> Column:
    return F.array().cast(SPANS)


def named(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value combined with all before it. Every step doubles the reach, so few steps cover any list."""

    def step(done: Column, k: Column) -> Column:
        return F.transform(done, lambda x, i: combine(x, F.get(done, i - F.pow(F.lit(2), k).cast("int"))))

    last = F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")
    return F.aggregate(F.sequence(F.lit(0), last), values, step)


def spans(text: Column, rule: Rule, order: int) -> Column:
    """The rule's matches, leftmost first and without overlap; places are in code points.

    The pieces between matches and the matches themselves, laid end to end, give the places.
    """
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    sizes = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.length)
    counted = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.length)
    steps = F.zip_with(F.slice(gaps, 1, F.greatest(F.size(gaps) - 1, F.lit(0))), sizes, lambda gap, size: gap + size)
    ends = named(steps, lambda values: running(values, lambda a, b: a + F.coalesce(b, F.lit(0))))
    places = F.arrays_zip(ends.alias("end"), sizes.alias("size"), counted.alias("counted"))
    placed = F.transform(places, lambda p: F.struct(p["end"] - p["size"], F.lit(order), p["end"], F.lit(rule.kind), p["counted"])).cast(SPANS)
    return F.filter(placed, lambda span: span["counted"] >= rule.least)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets`` to ``docs`` (``doc_id``, ``text`` and any others): the sorted spans of all rules.

    Each span has ``start``, ``order`` (the rule's place in ``rules``), ``end`` and ``kind``. A null
    or empty text has none. Repeated rows get the same spans, and rows without an id
    their own. A column of ``docs`` named ``secrets`` is replaced, and all others stay.
    """
    queries = {rule: trigram_query(rule.pattern) for rule in rules}
    indexed = tuple(rule for rule in rules if queries[rule])
    # The given columns travel as one, so that none can clash with those added here.
    rows = docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "secrets")).alias("_row"))
    text = F.coalesce(F.col("text"), F.lit(""))
    if indexed:
        trigrams = sorted({t for rule in indexed for clause in queries[rule] for t in clause})
        found = written(candidates(trigram_index(docs, trigrams), indexed), "secret-candidates")
        found = broadcast_if_small(found.withColumnRenamed("doc_id", "_found_id"))
        rows = rows.join(found, F.col("doc_id").eqNullSafe(F.col("_found_id")), "left")
    parts = []
    for order, rule in enumerate(rules):
        wanted = F.array_contains("_rules", rule.kind) if queries[rule] else text.rlike(rule.pattern)
        parts.append(F.when(wanted, spans(text, rule, order)).otherwise(no_spans()))
    return rows.select("_row.*", F.array_sort(F.concat(*parts)).alias("secrets"))


CHUNK = 1024  # code points; a piece of a text is looked up in the chunks that hold it


def masked(text: Column, secrets: Column) -> Column:
    """The text with each secret replaced by its kind in brackets; of overlapping ones, the first names it."""

    def masked_in(chunks: Column, done: Column) -> Column:
        def piece(start: Column, end: Column) -> Column:
            first = F.floor(start / CHUNK).cast("int")
            some = F.array_join(F.slice(chunks, first + 1, F.floor(end / CHUNK).cast("int") - first + 1), "")
            return F.substring(some, start - first * CHUNK + 1, end - start)

        def masked_piece(span: Column, i: Column) -> Column:
            before = F.coalesce(F.get(done, i - 1), F.lit(0))
            return F.when(span["start"] >= before, F.concat(piece(before, span["start"]), F.lit("["), span["kind"], F.lit("]")))

        rest = piece(F.element_at(done, -1), F.length(text))
        return F.concat(F.array_join(F.transform(secrets, masked_piece), ""), rest)

    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))
    ends = named(F.transform(secrets, lambda span: span["end"]), lambda values: running(values, lambda a, b: F.greatest(a, b)))
    whole = named(F.struct(chunks.alias("chunks"), ends.alias("done")), lambda v: masked_in(v["chunks"], v["done"]))
    return F.when(F.size(secrets) > 0, whole).otherwise(text)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by general rule, and a list of all spans."""
    found = find_secrets(documents(spark, tables_dir).select("doc_id", "text"))
    general = F.filter("secrets", lambda span: span["order"] < len(GENERAL_RULES))

    def listed(some: Column) -> Column:
        return F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *(number(rule.kind) for rule in GENERAL_RULES), F.sha2(listed(general), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))

"""Credentials left in texts, found through a trigram index.

Each rule is a regular expression. The three-letter strings that any match must
contain are read off it as a Boolean query (an OR of ANDs). An inverted index
lists, for each such trigram, the texts that hold it; intersecting the lists
leaves few candidates, and only those are searched with the expression. A rule
without a necessary trigram, such as a run of hexadecimal digits, is searched in
every text. Only trigrams that some rule asks for are indexed."""

from __future__ import annotations

from collections.abc import Callable
from itertools import product
from re import _constants as op
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.tables import Workspace, read, unused_name


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has at least ``shortest`` characters."""
    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


# The first three are the base rules. A run of hexadecimal digits or capitals is
# asked for at its least length in the expression itself: runs are taken whole, so
# that finds the same spans as dropping short runs later.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)
BASE_KINDS = ("assign", "access", "hex")
GAP = "\n"
MOST_ALTERNATIVES = 256
# Of an alternative's trigrams so many are looked up, spread over its length: more
# of them would cost index work and hardly exclude a text.
GRAMS = 3
# Spans are added up in blocks, so that a text with very many of them isn't copied for each.
BLOCK = 256


def _alternatives(parsed) -> set[str]:
    """Strings of which any match contains one, with GAP wherever anything may stand."""
    found = {""}
    for kind, value in parsed:
        if kind is op.LITERAL:
            one = {chr(value)}
        elif kind is op.IN and len(value) <= 8 and all(k is op.LITERAL for k, _ in value):
            one = {chr(v) for _, v in value}
        elif kind is op.SUBPATTERN:
            one = _alternatives(value[-1])
        elif kind is op.BRANCH:
            one = set().union(*map(_alternatives, value[1]))
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
            one = {""} | _alternatives(value[2])
        elif kind is op.MAX_REPEAT and value[0] > 0:
            one = {x + GAP for x in _alternatives(value[2])}
        else:
            one = {GAP}
        found = {x + y for x, y in product(found, one)} if len(found) * len(one) <= MOST_ALTERNATIVES else {x + GAP for x in found}
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams: any match of ``pattern`` contains all of one set. Empty if no trigram is necessary."""
    options = [dict.fromkeys(part[i: i + 3].lower() for part in text.split(GAP) for i in range(len(part) - 2))
               for text in _alternatives(_parser.parse(pattern))]
    least = [list(x) for x in options if not any(y.keys() < x.keys() for y in options)]
    if [] in least:
        return []
    return sorted({frozenset(x[i * (len(x) - 1) // (GRAMS - 1)] for i in range(GRAMS)) for x in least}, key=sorted)


SPANS = "array<struct<start:int,kind_order:int,end:int,kind:string>>"


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _in_blocks(items: Column, item_type: str, add_block: Callable[[Column, Column], Column]) -> Column:
    """Folds blocks of an array into (at: a position in the text, found: one ``item_type`` for each block)."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{item_type}>").alias("found"))
    blocks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK)), lambda first: F.slice(items, first, BLOCK))
    return F.aggregate(blocks, start, add_block)


def _extended(state: Column, at: Column, found: Column) -> Column:
    return F.struct(at.alias("at"), F.concat(state["found"], F.array(found)).alias("found"))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Spans of the rule's matches in code points: the pieces between matches and the matches themselves, added up."""
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                          F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))

    def add(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(order).alias("kind_order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        found = F.when(F.length(piece["value"]) >= rule.shortest, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    def add_block(state: Column, block: Column) -> Column:
        start = F.struct(state["at"].alias("at"), F.array().cast(SPANS).alias("found"))
        return F.aggregate(block, start, add, lambda end: _extended(state, end["at"], end["found"]))
    return F.when(text.rlike(rule.pattern), _bind(pieces, lambda items: F.flatten(_in_blocks(items, SPANS, add_block)["found"])))


def candidates(documents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(id, text_hash, kinds): for each text with all trigrams of some alternative of a rule, those rules' kinds."""
    terms = [(rule.kind, i, gram, len(grams)) for rule in rules
             for i, grams in enumerate(trigram_query(rule.pattern)) for gram in sorted(grams)]
    vocabulary = F.array(*map(F.lit, sorted({term[2] for term in terms})))
    held = F.transform(F.array(F.lower("text")), lambda text: F.filter(vocabulary, lambda gram: F.contains(text, gram)))[0]
    postings = documents.select("id", "text_hash", F.explode(held).alias("gram"))
    asked = F.inline(F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(i).alias("alternative"), F.lit(g).alias("gram"), F.lit(n).alias("grams"))
                               for k, i, g, n in terms]))
    # As many rows as the rules have trigrams.
    query = F.broadcast(documents.sparkSession.range(1).select(asked))
    return (postings.join(query, "gram").groupBy("id", "text_hash", "kind", "alternative", "grams").agg(F.count("*").alias("n"))
            .where("n >= grams").groupBy("id", "text_hash").agg(F.collect_set("kind").alias("kinds")))


def find_secrets(documents: DataFrame, work: Workspace, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` (doc_id, text, ...) with a column ``secrets``: array of (start, kind_order, end, kind) by start, then rule.

    Spans count code points and exclude their end. Matches of one rule don't
    overlap; those of different rules may. A null or empty text has none. Rows
    that repeat are kept and get the same spans; a column ``secrets`` in the
    input is replaced."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    indexed = [rule for rule in rules if trigram_query(rule.pattern)]
    keyed = documents.select(F.col("doc_id").alias("id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    documents = documents.drop("secrets")
    helper = unused_name(documents)
    found = work.keep(candidates(keyed, tuple(indexed))).select(F.struct("id", "text_hash", "kinds").alias(helper))
    joined = documents.join(found, F.col("doc_id").eqNullSafe(F.col(f"{helper}.id")) & (F.xxhash64(text) == F.col(f"{helper}.text_hash")), "left")
    none = F.array().cast(SPANS)
    spans = [F.coalesce(_spans(text, rule, i) if rule not in indexed else F.when(F.array_contains(f"{helper}.kinds", rule.kind), _spans(text, rule, i)), none)
             for i, rule in enumerate(rules)]
    return joined.withColumn("secrets", F.array_sort(F.concat(*spans))).drop(helper)


def mask_secrets(found: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The result of ``find_secrets`` with each secret's span in ``text`` replaced; overlapping spans become one mask."""
    text = F.col("text")

    def add_block(state: Column, block: Column) -> Column:
        base = state["at"]
        start = F.struct(base.alias("at"), F.array().cast("array<string>").alias("found"))

        def masked(part: Column) -> Column:
            """The text from where the last block ended, with this block's spans masked."""
            def add(inner: Column, span: Column) -> Column:
                before = F.substring(part, inner["at"] - base + 1, span["start"] - inner["at"])
                kept = F.when(span["start"] >= inner["at"], F.concat(inner["found"], F.array(before, F.lit(mask)))).otherwise(inner["found"])
                return F.struct(F.greatest(inner["at"], span["end"]).alias("at"), kept.alias("found"))
            return F.aggregate(block, start, add, lambda end: _extended(state, end["at"], F.array_join(end["found"], "")))
        return _bind(F.substring(text, base + 1, F.array_max(F.transform(block, lambda span: span["end"])) - base), masked)
    whole = _bind(_in_blocks(F.col("secrets"), "string", add_block),
                  lambda end: F.concat(F.array_join(end["found"], ""), F.substring(text, end["at"] + 1, F.length(text))))
    return found.withColumn("text", F.when(F.size("secrets") > 0, whole).otherwise(text)).drop("secrets")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts and a digest of the base rules' spans, and the spans of all rules."""
    found = find_secrets(read(spark, data_dir, "documents"), Workspace(spark, "secrets"))
    base = F.filter("secrets", lambda s: s["kind_order"] < len(BASE_KINDS))
    counts = [F.expr(f"size(filter(secrets, s -> s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans"))

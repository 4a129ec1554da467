"""Secret scan: credentials in texts, found through a trigram inverted index.

Each rule is a regular expression. From its mandatory literals a Boolean query
over trigrams is derived: every clause needs one of its strings, and a string
needs all its trigrams. The index lists the documents of every trigram that a
query mentions; intersecting the lists gives a rule's candidate documents, and
only those are searched with the expression. A rule without mandatory trigrams
searches every text.

Defined results: a null or empty text has no findings. Rows that share an id
share candidates, but each text is searched for itself.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import and_, or_
from re import _constants as op
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Beyond so many alternative strings, a clause is closed and the next one begun.
MAX_STRINGS = 32


@dataclass(frozen=True)
class Rule:
    """Matches are kept if the given group has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)


def strings_of(node: tuple) -> set[str] | None:
    """All strings that a part of an expression matches, if they are few and known."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.AT:
        return {""}
    if kind is op.IN:
        return {chr(v).lower() for _, v in value} if len(value) <= 4 and all(k is op.LITERAL for k, _ in value) else None
    if kind is op.MAX_REPEAT and value[:2] == (0, 1):
        inner = strings_of_sequence(value[2])
        return inner and inner | {""}
    if kind is op.SUBPATTERN:
        return strings_of_sequence(value[3])
    if kind is op.BRANCH:
        branches = [strings_of_sequence(b) for b in value[1]]
        return None if None in branches else set().union(*branches)
    return None


def strings_of_sequence(nodes: list[tuple]) -> set[str] | None:
    found = {""}
    for options in map(strings_of, nodes):
        if options is None or len(found) * len(options) > MAX_STRINGS:
            return None
        found = {a + b for a, b in product(found, options)}
    return found


def trigram_query(pattern: str) -> list[set[frozenset[str]]]:
    """Clauses that each need one of their sets of trigrams whole; no clause if nothing is mandatory."""
    clauses, current = [], {""}
    for options in [*map(strings_of, regex_parser.parse(pattern)), None]:
        if options is None or len(current) * len(options) > MAX_STRINGS:
            clauses.append(current)
            current = options or {""}
        else:
            current = {a + b for a, b in product(current, options)}
    grams = [{frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in clause} for clause in clauses]
    return [{g for g in clause if not any(other < g for other in clause)} for clause in grams if frozenset() not in clause]


def candidate_rules(docs: DataFrame, queries: dict[str, list[set[frozenset[str]]]]) -> DataFrame:
    """``id`` and the ``kinds`` whose trigram query it satisfies, from the inverted index of ``id`` and ``text``."""
    grams = sorted({g for query in queries.values() for clause in query for needed in clause for g in needed})
    low = docs.select("id", F.lower("text").alias("low"))
    listed = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(g)), F.lit(g)) for g in grams]))
    postings = low.select("id", F.explode(listed).alias("gram"))

    def satisfied(query: list[set[frozenset[str]]]) -> Column:
        def whole(needed: frozenset[str]) -> Column:
            return F.size(F.array_intersect("grams", F.array(*map(F.lit, sorted(needed))))) == len(needed)

        return reduce(and_, [reduce(or_, map(whole, clause)) for clause in query])

    kinds = F.array_compact(F.array(*[F.when(satisfied(query), F.lit(kind)) for kind, query in queries.items()]))
    met = postings.groupBy("id").agg(F.collect_set("gram").alias("grams")).select("id", kinds.alias("kinds"))
    return met.where(F.size("kinds") > 0)


def spans(rule: Rule, order: int) -> Column:
    """Start, order, end and kind of each match in ``text``, in code points.

    The text between matches and the matches themselves, taken in turn, give the positions."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all("text", pattern, F.lit(0))
    values = F.regexp_extract_all("text", pattern, F.lit(rule.group))
    parts = F.arrays_zip(F.split("text", rule.pattern, -1).alias("gap"), matches.alias("match"), values.alias("value"))
    found = "array<struct<start:int,order:int,end:int,kind:string>>"

    def add(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        kept = F.length(part["value"]) >= max(1, rule.min_length)
        more = F.when(kept, F.concat(so_far["found"], F.array(span))).otherwise(so_far["found"])
        return F.struct(end.alias("at"), more.cast(found).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(found).alias("found"))
    return F.aggregate(parts, start, add, lambda x: x["found"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``findings``, an array of (start, order, end, kind) by start, then rule."""
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    if queries:
        candidates = candidate_rules(texts, queries).withColumnRenamed("id", "candidate")
        texts = texts.join(candidates, texts["id"].eqNullSafe(candidates["candidate"]), "left")
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    found = []
    for order, rule in enumerate(rules):
        worth = F.array_contains("kinds", rule.kind) if rule.kind in queries else F.col("text").rlike(rule.pattern)
        found.append(F.when(worth, spans(rule, order)).otherwise(none))
    return texts.select(F.col("id").alias("doc_id"), F.array_sort(F.concat(*found)).alias("findings"))

"""Find credentials in texts through an inverted index of trigrams.

From each rule's pattern follows a Boolean query: sets of three-character
strings of which one must occur in full wherever the pattern matches.  The
index holds, for every trigram that some rule asks for, the documents with
it; intersecting these postings leaves the candidates on which the pattern
is run.  Rules without mandatory trigrams run on every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from re import _constants as ops
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.spans import match_spans, with_value

MOST_VARIANTS = 64


@dataclass(frozen=True)
class SecretRule:
    """A kind of credential: its pattern, and the least length that ``group`` must have."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               2, 8),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 16),
    SecretRule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
)
FURTHER_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    SecretRule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def _strings(items) -> set[str] | None:
    """Every string that ``items`` match, lower-cased; None if they are many."""
    out = {""}
    for op, arg in items:
        if op is ops.LITERAL:
            more = {chr(arg).lower()}
        elif op is ops.IN and all(o is ops.LITERAL for o, _ in arg):
            more = {chr(c).lower() for _, c in arg}
        elif op is ops.SUBPATTERN:
            more = _strings(arg[-1])
        elif op is ops.BRANCH:
            parts = [_strings(x) for x in arg[1]]
            more = None if None in parts else set().union(*parts)
        elif op is ops.MAX_REPEAT and arg[:2] == (0, 1):
            more = _strings(arg[2])
            more = more and more | {""}
        else:
            more = None
        if more is None or len(out) * len(more) > MOST_VARIANTS:
            return None
        out = {a + b for a in out for b in more}
    return out


def trigram_query(pattern: str) -> set[frozenset[str]]:
    """Alternatives, each a set of trigrams; any matching text has all those of one of them.

    An empty alternative means that nothing is mandatory.  Letters are lower case.
    """
    def both(a, b):
        return {x | y for x in a for y in b}

    def query(items) -> set[frozenset[str]]:
        out, run = {frozenset()}, []
        for item in [*items, None]:
            if item is not None and _strings([*run, item]) is not None:
                run.append(item)
                continue
            out = both(out, {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in _strings(run)})
            run = []
            if item is None:
                break
            op, arg = item
            if _strings([item]) is not None:
                run = [item]
            elif op is ops.SUBPATTERN:
                out = both(out, query(arg[-1]))
            elif op is ops.BRANCH:
                out = both(out, set().union(*(query(x) for x in arg[1])))
            elif op is ops.MAX_REPEAT and arg[0] > 0:
                out = both(out, query(arg[2]))
        return {a for a in out if not any(b < a for b in out)}

    return query(_parser.parse(pattern))


def candidate_rules(docs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Documents whose trigrams satisfy a rule's query: ``doc_id``, ``rules`` (kinds)."""
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    terms = [(kind, i, len(grams), gram) for kind, query in queries.items() if frozenset() not in query
             for i, grams in enumerate(sorted(query, key=sorted)) for gram in sorted(grams)]
    clauses = docs.sparkSession.createDataFrame(terms, "kind string, clause int, size int, gram string")
    grams = F.array(*[F.lit(g) for g in sorted({t[3] for t in terms})])
    present = with_value(F.lower("text"), lambda low: F.filter(grams, lambda g: F.contains(low, g)))
    postings = docs.select("doc_id", F.explode(present).alias("gram"))
    return (postings.join(clauses, "gram").groupBy("doc_id", "kind", "clause")
            .agg(F.size(F.collect_set("gram")).alias("met"), F.first("size").alias("size")).where("met = size")
            .groupBy("doc_id").agg(F.collect_set("kind").alias("rules")))


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = BASE_RULES + FURTHER_RULES) -> DataFrame:
    """Locate every secret of every text.

    ``docs`` has ``doc_id`` and ``text``.  Returns one row per input row:
    ``doc_id`` and ``found``, an array of (start, kind_no, kind, stop) in
    order of start, then of ``rules``; offsets count code points, ``stop`` is
    exclusive.  Null and empty texts have none.  Rows that share an id are
    searched separately.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    wanted = candidate_rules(docs, rules).select(F.col("doc_id").alias("of"), "rules")
    indexed = {r.kind for r in rules if frozenset() not in trigram_query(r.pattern)}

    def spans(no: int, rule: SecretRule) -> Column:
        found = match_spans(F.col("text"), rule.pattern, lambda m: F.length(m) >= rule.least, rule.group)
        found = F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(no).alias("kind_no"),
                                                      F.lit(rule.kind).alias("kind"), s["stop"].alias("stop")))
        if rule.kind not in indexed:
            return found
        return F.when(F.array_contains("rules", rule.kind), found).otherwise(F.array().cast(
            "array<struct<start:int,kind_no:int,kind:string,stop:int>>"))

    return (docs.join(wanted, docs.doc_id.eqNullSafe(wanted.of), "left")
            .select("doc_id", F.sort_array(F.concat(*[spans(i, r) for i, r in enumerate(rules)])).alias("found")))


def span_list(found: Column) -> Column:
    """``kind:start:stop`` of each span, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

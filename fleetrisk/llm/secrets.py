"""Finding and masking secrets with a trigram index.

Each rule is a regular expression. The triples of letters that its matches must
hold become a Boolean query; an inverted index over just these triples names the
documents that fulfil it, and only those are searched with the expression. A
rule that demands no triple is searched for in every text. Everything runs as
DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetrisk.llm.trigrams import trigram_query


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


_LABEL = r"[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
#: A private key from its first line to its last; without a last line, to the end of the encoded lines.
PRIVATE_KEY = (
    rf"-----BEGIN {_LABEL}"
    r"(?:[\s\\nr]*+(?:Proc-Type|DEK-Info|Version|Comment):[^\r\n\\]*+)*+"
    rf"(?:[^-]*+-----END {_LABEL}|"
    r"(?:[\s\\]*+[A-Za-z0-9+/=]{30,}+)*+(?:[\s\\]*+[A-Za-z0-9+/]*+={1,2}|(?:\r?\n|\\n)[A-Za-z0-9+/]++(?![^\r\n\\]))?)"
)
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abps]-[A-Za-z0-9-]{10,}"),
)
BASE_KINDS = ("assign", "access", "hex")


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def postings(texts: DataFrame, triples: list[str]) -> DataFrame:
    """The inverted index ``triple, key`` over the given triples; letter case is ignored."""
    held = F.filter(F.array(*map(F.lit, triples)), lambda triple: F.contains(F.col("lowered"), triple))
    return texts.select("key", F.lower("text").alias("lowered")).select("key", F.explode(held).alias("triple"))


def candidates(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """The texts that fulfil a rule's trigram query, as ``key, kinds``, by intersecting postings."""
    held = F.collect_set("triple")
    fulfilled = []
    for rule in rules:
        query = trigram_query(rule.pattern)
        alternatives = [F.size(F.array_except(F.array(*map(F.lit, sorted(x))), F.col("held"))) == 0 for x in sorted(query, key=sorted)]
        matches = alternatives[0]
        for alternative in alternatives[1:]:
            matches = matches | alternative
        fulfilled.append(F.when(matches, F.lit(rule.kind)))
    kinds = F.array_compact(F.array(*fulfilled))
    return index.groupBy("key").agg(held.alias("held")).select("key", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _matches(rule: Rule) -> Column:
    """For every match its kind, the length of the text since the last match, its own length, and whether it counts."""
    found = F.regexp_extract_all(_text(), F.lit(rule.pattern), F.lit(0))
    judged = F.regexp_extract_all(_text(), F.lit(rule.pattern), F.lit(rule.group)) if rule.group else found
    gaps = F.slice(F.split(_text(), rule.pattern, -1), F.lit(1), F.size(found))
    parts = F.arrays_zip(gaps.alias("gap"), found.alias("match"), judged.alias("value"))
    return F.transform(
        parts,
        lambda part, place: F.struct(
            F.lit(rule.kind).alias("kind"), place.alias("place"), F.length(part["gap"]).alias("gap"), F.length(part["match"]).alias("size"), (F.length(part["value"]) >= rule.least).alias("counts")
        ),
    )


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All secrets of each text: ``key, spans`` with one row for each distinct text that has any.

    ``documents`` needs ``text`` and a non-null ``key`` that is equal only for
    equal texts. A span has ``start, rank, end, kind``: code points with the end
    excluded, and the rule's place in ``rules``; spans are sorted. Matches of one
    rule don't overlap. A null text has none.
    """
    indexed = tuple(rule for rule in rules if trigram_query(rule.pattern) is not None)
    scanned = tuple(rule for rule in rules if rule not in indexed)
    texts = documents.select("key", "text")
    nothing = F.lit(None)
    found = texts.select("key", F.explode(F.concat(*(F.when(_text().rlike(r.pattern), _matches(r)).otherwise(F.array()) for r in scanned)) if scanned else F.array(nothing)).alias("m"))
    if indexed:
        triples = sorted({t for rule in indexed for x in trigram_query(rule.pattern) for t in x})
        named = texts.join(candidates(postings(texts, triples), indexed), "key")
        searched = F.concat(*(F.when(F.array_contains("kinds", rule.kind), _matches(rule)).otherwise(F.array()) for rule in indexed))
        more = named.select("key", F.explode(searched).alias("m"))
        found = found.union(more) if scanned else more
    found = found.select("key", "m.*").distinct()
    so_far = Window.partitionBy("key", "kind").orderBy("place")
    end = F.sum(F.col("gap") + F.col("size")).over(so_far)
    rank = F.array_position(F.array(*(F.lit(r.kind) for r in rules)), F.col("kind")).cast("int")
    spans = found.withColumn("end", end).where("counts").select("key", F.struct((F.col("end") - F.col("size")).alias("start"), rank.alias("rank"), "end", "kind").alias("span"))
    return spans.groupBy("key").agg(F.sort_array(F.collect_list("span")).alias("spans"))


def with_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, added: str = "spans") -> DataFrame:
    """``documents`` with the column ``added`` holding each text's spans, empty without secrets. Every row stays."""
    keyed = documents.withColumn("_key", F.concat_ws(":", F.xxhash64("text").cast("string"), F.length("text").cast("string"), F.col("doc_id").cast("string")))
    none = F.array().cast("array<struct<start:bigint,rank:int,end:bigint,kind:string>>")
    found = find_secrets(keyed.select(F.col("_key").alias("key"), "text"), rules).toDF("_key", "_found")
    return keyed.join(found, "_key", "left").withColumn(added, F.coalesce("_found", none)).drop("_key", "_found")


def mask_secrets(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("end"))

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, (state["end"] + 1).cast("int"), (span["start"] - state["end"]).cast("int"))
        masked = F.concat(state["done"], between, F.lit("["), span["kind"], F.lit("]"))
        return F.struct(F.when(span["start"] >= state["end"], masked).otherwise(state["done"]).alias("done"), F.greatest(state["end"], span["end"]).alias("end"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, step, lambda s: F.concat(s["done"], F.substring(text, (s["end"] + 1).cast("int"), F.length(text)))))


def _of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def document_secrets(spark: SparkSession, dataset_root: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    documents = spark.read.parquet(f"{dataset_root}/documents.parquet").select("doc_id", "text")
    spans = F.col("spans")
    counts = [F.size(_of_kinds(spans, kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return with_secrets(documents).select("doc_id", *counts, F.sha2(_listed(_of_kinds(spans, *BASE_KINDS)), 256).alias("base_sha256"), _listed(spans).alias("spans"))

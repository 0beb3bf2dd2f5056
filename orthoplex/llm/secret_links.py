"""Secret scan that links the parts of credentials.

Three patterns name secrets on their own: an assignment to a secret-like name, an access
key and a long hexadecimal run. Other strings are only suspicious: a user or key
identifier, a short or oddly named secret value, a service address. These weak parts are
reported only when the parts that complete them lie close by in the same text, which an
interval join over the found spans decides. All of it runs as DataFrame expressions.
Positions are code points, the end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orthoplex.llm.common import load, staged, with_own_columns

# Patterns that stand on their own, in reporting order. A match counts when the group
# named beside it has at least the given number of characters.
BASE = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
# Where the name of a weak part may begin: not inside a word, but after a separator (db_user), at a
# change of case (SecretAccessKey) or after a usual short prefix (dbuser).
BEGIN = r"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z])|(?<=(?<![A-Za-z])(?:db|DB|Db|my|MY|My)))"
# Patterns of weak parts, reported only when linked. The access key of a secret is a value and no identifier.
WEAK = {
    "identifier": (
        BEGIN + r"""(?i)(?:(?<!secret)(?<!secret_)access_?key(?:_?id)?|client_?id|user_?(?:name|id)?|login|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]{3,}""",
        0,
        1,
    ),
    "value": (
        BEGIN + r"""(?i)(?:pass|pwd|pin|key|auth|credential|password|passwd|secret|token)["']?\x20*[:=]\x20*["']?[^\s"',;]{4,}""",
        0,
        1,
    ),
    "endpoint": (BEGIN + r"""(?i)(?:https?://[^\s"'<>]+|(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._:/-]+)""", 0, 1),
}
KINDS = [*BASE, *WEAK]
# The part that each kind plays in a credential.
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret", "identifier": "identifier", "value": "secret", "endpoint": "endpoint"}
# Parts belong to one credential when at most this many characters lie between them.
SCOPE = 200

SPAN = "struct<start:int,kind:int,end:int>"


def pattern_spans(text: Column, kind: str) -> Column:
    """Spans of the leftmost, non-overlapping matches of a pattern.

    Splitting at the matches gives the stretches between them, so the lengths of both, in
    turn, add up to positions.
    """
    pattern, group, least = {**BASE, **WEAK}[kind]
    found = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.char_length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.char_length).alias("length"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.char_length).alias("part"),
    )
    none = F.array().cast(f"array<{SPAN}>")

    def add(done: Column, m: Column) -> Column:
        start = done["at"] + m["gap"]
        end = start + F.coalesce(m["length"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        kept = F.when(m["part"] >= least, F.array(span)).otherwise(none)
        return F.struct(end.alias("at"), F.concat(done["spans"], kept).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(found, start, add, lambda done: done["spans"])).otherwise(none)


def linked_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Weak spans with their complement in reach: ``(text_key, linked)``.

    ``parts`` has ``text_key``, ``base`` and ``weak`` span arrays, one row per text. A weak
    value needs an identifier, a weak identifier needs a secret, and an endpoint needs
    both. A weak span that overlaps a base span adds nothing and is left out.
    """
    roles = F.array(*(F.lit(ROLES[k]) for k in KINDS))
    spans = parts.where(F.size("weak") > 0).select("text_key", F.explode(F.concat("base", "weak")).alias("span"))
    cells = lambda low, high: F.explode(F.sequence(F.floor(low / scope), F.floor(high / scope)))
    weak = spans.where(F.col("span.kind") >= len(BASE)).select(
        "text_key", "span", cells(F.col("span.start") - scope, F.col("span.end") + scope).alias("cell")
    )
    near = spans.select(
        "text_key",
        F.col("span").alias("other"),
        F.element_at(roles, F.col("span.kind") + 1).alias("role"),
        cells(F.col("span.start"), F.col("span.end")).alias("cell"),
    )
    in_reach = (F.col("other.start") <= F.col("span.end") + scope) & (F.col("span.start") <= F.col("other.end") + scope)
    overlap = (F.col("other.start") < F.col("span.end")) & (F.col("span.start") < F.col("other.end"))
    partner = lambda role: F.bool_or((F.col("role") == role) & ~overlap)
    judged = (
        weak.join(near, ["text_key", "cell"])
        .where(in_reach)
        .groupBy("text_key", "span")
        .agg(
            partner("secret").alias("secret"),
            partner("identifier").alias("identifier"),
            F.bool_or(overlap & (F.col("other.kind") < len(BASE))).alias("known"),
        )
    )
    kind = F.element_at(F.array(*(F.lit(k) for k in KINDS)), F.col("span.kind") + 1)
    complete = (
        F.when(kind == "value", F.col("identifier"))
        .when(kind == "identifier", F.col("secret"))
        .otherwise(F.col("secret") & F.col("identifier"))
    )
    return judged.where(complete & ~F.col("known")).groupBy("text_key").agg(F.collect_list("span").alias("linked"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``text_key``, ``base`` and ``spans`` beside the columns of ``docs`` other than ``text``.

    ``base`` holds the spans of the patterns that stand alone, ``spans`` also the linked weak
    parts, both by start. ``text_key`` is a digest of the text. A NULL text is an empty one.
    Repeated rows get equal results.
    """
    text = F.coalesce("text", F.lit(""))
    gather = lambda kinds: F.array_sort(F.concat(*(pattern_spans(text, k) for k in kinds)))
    parts = staged(
        docs.select(
            *(c for c in docs.columns if c != "text"),
            F.md5(F.encode(text, "UTF-8")).alias("text_key"),
            gather(BASE).alias("base"),
            gather(WEAK).alias("weak"),
        ),
        "secret_parts",
    )
    each_text = parts.where(F.size("weak") > 0).select("text_key", "base", "weak").dropDuplicates(["text_key"])
    joined = parts.join(linked_parts(each_text), "text_key", "left")
    every = F.when(F.col("linked").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "linked")))
    return joined.withColumn("spans", every).drop("weak", "linked")


def joined_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    kinds = F.array(*(F.lit(k) for k in KINDS))
    name = lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])
    return F.array_join(F.transform(spans, name), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, their digest, and all spans."""
    found = find_secrets(load(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in BASE),
        F.sha2(F.encode(joined_spans(F.col("base")), "UTF-8"), 256).alias("base_sha256"),
        joined_spans(F.col("spans")).alias("spans"),
    )


def redacted(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every found span of ``text`` replaced by ``mask``.

    Overlapping spans become one mask; NULL texts stay NULL.
    """
    found = find_secrets(docs.select("text")).where(F.size("spans") > 0)
    spans = staged(found.select("text_key", "spans").dropDuplicates(["text_key"]), "secret_spans")
    text = F.col("text")

    def replace(done: Column, s: Column) -> Column:
        fresh = s["start"] >= done["at"]
        between = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        return F.struct(
            F.greatest(s["end"], done["at"]).alias("at"),
            F.concat(done["out"], F.when(fresh, F.concat(between, F.lit(mask))).otherwise("")).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.lit(2**31 - 1)))
    clean = F.when(F.col("spans").isNull(), text).otherwise(F.aggregate("spans", start, replace, rest))

    def cleaned(df: DataFrame) -> DataFrame:
        keyed = df.withColumn("text_key", F.md5(F.encode("text", "UTF-8")))
        return keyed.join(spans, "text_key", "left").withColumn("text", clean)

    return with_own_columns(docs, ["text"], cleaned)

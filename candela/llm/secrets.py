"""Secrets in texts, with parts of one credential linked to each other.

Assignments of secrets, access key identifiers and long hexadecimal strings
are reported wherever they stand. Weaker candidates (account names, unlabelled
key material, endpoints) are common in harmless text; they are reported only
if the parts that complete a credential stand within the same scope, found by
an interval join. Everything runs as SQL expressions inside Spark.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.session import new_work_dir
from candela.sources.tables import read_table

BASE_KINDS = ("assign", "access", "hex")
WEAK_KINDS = ("account", "key", "endpoint")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "account": r"""(?i:client_?id|account_?id|access_?key_?id|user_?name)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{4,}""",
    "key": r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/]))"
    r"(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{40}",
    "endpoint": r"(?:https?|wss?|jdbc:[a-z0-9]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://[A-Za-z0-9._:@/?&=%-]{4,}",
}
#: What a text must contain for a pattern to match at all; others are not searched.
NEEDED = {"assign": (":", "="), "access": ("AKIA",), "account": (":", "="), "endpoint": ("://",)}
#: Parts that name an account, and parts that unlock it.
IDENTIFIERS, KEYS = ("access", "account"), ("assign", "hex", "key")
MIN_SECRET = 6
MARK, OTHER_MARK = "\x01", "\x02"
SCOPE = 400


def _matches(text: Column, kind: str) -> Column:
    """Array of ``(start, rank, end, kind)`` of a pattern's matches, in code points.

    Matches are set between marks, and the lengths of the pieces between the
    marks give the positions. Marks in the text itself are swapped for another
    control character first, which no pattern matches.
    """
    if kind in NEEDED:
        text = F.when(reduce(or_, [text.contains(part) for part in NEEDED[kind]]), text)
    pieces = F.split(F.regexp_replace(text, PATTERNS[kind], f"{MARK}$0{MARK}"), MARK, -1)
    rank = (BASE_KINDS + WEAK_KINDS).index(kind)
    empty = F.array().cast("array<struct<start:bigint,rank:int,end:bigint,kind:string>>")
    start = F.lit(0).cast("bigint").alias("at")

    def step(state: Column, piece: Column) -> Column:
        end = state["at"] + F.length(piece)
        span = F.struct(state["at"].alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        wanted = state["inside"]
        if kind == "assign":
            wanted = wanted & (F.length(F.regexp_extract(piece, ASSIGN, 1)) >= MIN_SECRET)
        found = F.when(wanted, F.array_append(state["found"], span)).otherwise(state["found"])
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"), found.alias("found"))

    walked = F.aggregate(pieces, F.struct(start, F.lit(False).alias("inside"), empty.alias("found")), step, lambda s: s["found"])
    return F.when(F.size(pieces) > 1, walked).otherwise(empty)


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def complete_credentials(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Weak candidates among ``parts`` (``row, start, rank, end, kind``) with what completes them nearby.

    An account needs a key within ``scope`` characters, a key an account, and
    an endpoint both. Parts are joined by text and stretch of ``scope``
    characters, so only neighbours meet, however many parts a text has.
    """
    stretch = F.floor(F.col("start") / scope)
    weak = parts.where(F.col("kind").isin(*WEAK_KINDS)).withColumn(
        "stretch", F.explode(F.array(stretch - 1, stretch, stretch + 1))
    )
    near = parts.where(F.col("kind") != "endpoint").select(
        "row", stretch.alias("stretch"), F.col("start").alias("other"), F.col("kind").alias("other_kind")
    )
    met = weak.join(near, ["row", "stretch"]).where(F.abs(F.col("start") - F.col("other")) <= scope)
    has = lambda kinds: F.bool_or(F.col("other_kind").isin(*kinds))
    linked = met.groupBy("row", "start", "rank", "end", "kind").agg(has(IDENTIFIERS).alias("named"), has(KEYS).alias("keyed"))
    return linked.where(
        F.when(F.col("kind") == "account", F.col("keyed")).when(F.col("kind") == "key", F.col("named")).otherwise(F.col("named") & F.col("keyed"))
    ).drop("named", "keyed")


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Secrets in every row of ``docs`` (``doc_id, text``).

    Columns: ``doc_id``, a count per base kind, ``base_sha256`` (digest of the
    base matches' list) and ``spans`` (base matches and linked weak ones, as
    ``kind:start:end``, by start). Offsets are code points, ends exclusive.
    Null and empty texts have no spans; repeated rows are searched each; other
    columns are ignored.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "secrets")
    text = F.translate(F.coalesce("text", F.lit("")), MARK, OTHER_MARK)
    weak = F.concat(*[_matches(F.col("text"), kind) for kind in WEAK_KINDS])
    docs.select("doc_id", text.alias("text")).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.array_sort(F.concat(*[_matches(F.col("text"), kind) for kind in BASE_KINDS])).alias("base"),
        weak.alias("weak"),
    ).write.parquet(path)
    found = spark.read.parquet(path)
    apart = F.filter("weak", lambda w: ~F.exists("base", lambda b: (b["start"] < w["end"]) & (w["start"] < b["end"])))
    parts = found.where(F.size("weak") > 0).select("row", F.inline(F.concat("base", apart)))
    linked = complete_credentials(parts, scope).groupBy("row").agg(
        F.collect_list(F.struct("start", "rank", "end", "kind")).alias("linked")
    )
    spans = F.array_sort(F.when(F.col("linked").isNull(), F.col("base")).otherwise(F.concat("base", "linked")))
    counts = [_count(F.col("base"), kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.join(linked, "row", "left").select(
        "doc_id", *counts, F.sha2(_joined(F.col("base")), 256).alias("base_sha256"), _joined(spans).alias("spans")
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return find_secrets(read_table(spark, tables_dir, "documents"))

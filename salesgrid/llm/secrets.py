"""Secrets in text, in DataFrame functions only.

Strong findings stand alone: keyword assignments, access-key ids and long hexadecimal runs. Weak
candidates (an account identifier, a bare key, an endpoint) are common in clean text and are reported
only together: an interval join links every identifier with the keys and endpoints inside its scope,
``SCOPE`` code points to either side, and keeps those whose complementary parts co-occur.

Spans are (kind, start, end) in code points of the text, end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesgrid.llm.columns import indexes, let
from salesgrid.session import ensure_checkpoint_dir

SCOPE = 400

# Kind -> (pattern, length its value needs, group holding the value), in order of precedence.
STRONG = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 1),
    "access": (r"AKIA[A-Z0-9]{16,}", 20, 0),
    "hex": (r"[0-9a-f]{24,}", 24, 0),
}
# Parts of a credential that mean little on their own.
WEAK = {
    "identifier": r"""(?i:client_?id|user_?name|account_?id|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]{3,}""",
    "key": r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{0,39}[0-9])(?=[0-9+/a-z]{0,39}[A-Z])(?=[0-9+/A-Z]{0,39}[a-z])"
           r"[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])",
    "endpoint": r"(?:https?|jdbc:[a-z]+|s3|mongodb|postgres|redis)://[A-Za-z0-9._~:/@-]+",
}
KINDS = [*STRONG, *WEAK]
RUN = 1024


def _matches(text: Column, pattern: str, value_group: int = 0) -> Column:
    """array<struct<start, end, size>> of leftmost non-overlapping matches; size is the value group's length.

    Each extracted piece is the text since the last match with the match at its end, so the pieces'
    lengths add up to the matches' ends. \\G keeps a search from starting anywhere but after the last match."""
    pieces = F.regexp_extract_all(text, F.lit(rf"\G(?s:.*?)(?:{pattern})"), F.lit(0))
    found = F.transform(pieces, lambda p: F.struct(
        F.char_length(p).alias("piece"),
        F.char_length(F.regexp_extract(p, pattern, 0)).alias("match"),
        F.char_length(F.regexp_extract(p, pattern, value_group)).alias("size")))
    return let(found, _placed)


def _placed(found: Column) -> Column:
    """The matches with their places, from the lengths up to them. Adding to an array copies it, so this is done for
    ``RUN`` matches at a time."""
    none = F.array().cast("array<struct<start:int,end:int,size:int>>")

    def place(first: Column, run: Column) -> Column:
        def add(spans: Column, f: Column) -> Column:
            before = F.coalesce(F.get(spans, F.size(spans) - 1)["end"], first)
            return F.concat(spans, F.array(F.struct((before + f["piece"] - f["match"]).alias("start"),
                                                    (before + f["piece"]).alias("end"), f["size"].alias("size"))))

        return F.aggregate(run, none, add)

    def go_on(placed: Column, i: Column) -> Column:
        last = F.get(placed, F.size(placed) - 1)
        first = F.coalesce(F.get(last, F.size(last) - 1)["end"], F.lit(0))
        return F.concat(placed, F.array(place(first, F.slice(found, i * RUN + 1, RUN))))

    runs = indexes(F.ceil(F.size(found) / RUN).cast("int"))
    return F.flatten(F.aggregate(runs, F.array().cast("array<array<struct<start:int,end:int,size:int>>>"), go_on))


def _spans(text: Column, kind: str) -> Column:
    """array<struct<start, rank, end>>, rank being the kind's place in ``KINDS``."""
    pattern, least, group = STRONG.get(kind) or (WEAK[kind], 0, 0)
    return F.transform(F.filter(_matches(text, pattern, group), lambda s: s["size"] >= least), lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), s["end"].alias("end")))


def _ranks(*kinds: str) -> list[int]:
    return [KINDS.index(k) for k in kinds]


def _linked(found: DataFrame) -> DataFrame:
    """(row_id, linked): weak candidates of each text that some identifier's scope completes.

    Scopes and parts meet by text and by stretch of ``SCOPE`` code points. Spans of a kind do not
    overlap, so a scope holds a bounded number of parts, however many the text has."""
    parts = (found.where(F.size("weak") > 0)
             .select("row_id", F.explode(F.concat("strong", "weak")).alias("part")))
    identifiers = (parts.where(F.col("part.rank").isin(_ranks("access", "identifier")))
                   .select("row_id", F.col("part").alias("identifier"), F.explode(F.sequence(
                       F.floor((F.col("part.start") - SCOPE) / SCOPE), F.floor((F.col("part.end") + SCOPE) / SCOPE)
                   )).alias("stretch")))
    others = (parts.where(~F.col("part.rank").isin(_ranks("access", "identifier")))
              .withColumn("stretch", F.floor(F.col("part.start") / SCOPE)))
    near = F.col("part.start").between(F.col("identifier.start") - SCOPE, F.col("identifier.end") + SCOPE)
    scopes = (identifiers.join(others, ["row_id", "stretch"]).where(near)
              .groupBy("row_id", "identifier").agg(F.collect_set("part").alias("parts"))
              .where(F.exists("parts", lambda p: p["rank"].isin(_ranks("assign", "hex", "key")))))
    return (scopes.select("row_id", F.explode(F.concat("parts", F.array("identifier"))).alias("part"))
            .where(F.col("part.rank").isin(_ranks(*WEAK)))
            .groupBy("row_id").agg(F.collect_set("part").alias("linked")))


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, strong, linked) for every row of (doc_id, text): arrays of struct<start, rank, end> in
    text order, rank being the kind's place in ``KINDS``.

    A null or empty text has none; repeated rows and ids stay separate rows. What the scan finds (no
    texts) is checkpointed, as it is read for linking and for the result."""
    text = F.coalesce("text", F.lit(""))
    ensure_checkpoint_dir(docs.sparkSession)
    found = (docs.select("doc_id", F.concat(*[_spans(text, k) for k in STRONG]).alias("strong"),
                         F.concat(*[_spans(text, k) for k in WEAK]).alias("weak"))
             .withColumn("row_id", F.monotonically_increasing_id())
             .checkpoint())
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    return (found.join(_linked(found), "row_id", "left")
            .select("doc_id", F.sort_array("strong").alias("strong"),
                    F.sort_array(F.coalesce("linked", none)).alias("linked")))


def _listed(spans: Column) -> Column:
    names = F.lit(KINDS)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the number of strong findings of each kind, a digest of them and all spans as text
    (kind:start:end, comma-joined, by start and kind)."""
    def count(kind: str) -> Column:
        rank = KINDS.index(kind)
        return F.size(F.filter("strong", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{kind}")

    return find_secrets(docs).select(
        "doc_id", *[count(k) for k in STRONG], F.sha2(_listed(F.col("strong")), 256).alias("base_sha256"),
        _listed(F.sort_array(F.concat("strong", "linked"))).alias("spans"))

"""Document fingerprints by winnowing, in DataFrame functions only.

A text is cut into words (runs of non-blank characters; ideographs and kana count singly), every
``GRAM`` consecutive words are hashed, and from each window of ``WINDOW`` consecutive hashes the
smallest is kept, the rightmost one on ties, together with its word position. Any passage of
``GRAM + WINDOW - 1`` words or more that two texts share therefore leaves a common hash in both
fingerprints.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesgrid.llm.columns import indexes, let

GRAM = 3
WINDOW_STEPS = (1, 2)  # each step doubles the window: 2, then 4 hashes
WINDOW = 2 ** len(WINDOW_STEPS)

_SINGLE = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
_WORD = rf"[^\s{_SINGLE}]+|[{_SINGLE}]"


def _gram_hashes(text: Column) -> Column:
    words = F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0))
    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        indexes(F.when(F.size(h) == 0, 0).otherwise(F.greatest(F.size(h) - (GRAM - 1), F.lit(1)))),
        lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(GRAM)])))


def _window_minima(grams: Column) -> Column:
    """Positions of the rightmost smallest hash of every window, ascending and distinct."""
    def widen(best: Column, step: int) -> Column:
        def smaller(b: Column, i: Column) -> Column:
            left, right = F.get(b, i), F.get(b, F.least(i + step, F.size(b) - 1))
            return F.when(F.get(grams, right) <= F.get(grams, left), right).otherwise(left)

        return let(best, lambda b: F.transform(indexes(F.greatest(F.size(b) - step, F.lit(1))), lambda i: smaller(b, i)))

    return F.array_distinct(reduce(widen, WINDOW_STEPS, indexes(F.size(grams))))


def fingerprint(text: Column) -> Column:
    """struct<hashes: array<bigint>, positions: array<int>>: the kept hashes in text order, each with
    the position of its first word. A text shorter than ``GRAM`` words has one hash, of all its words;
    a null text or one without words has none."""
    grams = _gram_hashes(F.coalesce(text, F.lit("")))
    return let(grams, lambda g: let(
        F.when(F.size(g) == 0, F.array().cast("array<int>")).otherwise(_window_minima(g)),
        lambda p: F.struct(F.transform(p, lambda i: F.get(g, i)).alias("hashes"), p.alias("positions"))))


def likeness(left: Column, right: Column) -> Column:
    """Share (0 to 1) of two hash arrays that is common: 2 |A and B| / (|A| + |B|) over distinct hashes.
    Two empty fingerprints are alike (1); an empty and a non-empty one are not (0)."""
    return let(F.struct(F.array_distinct(left).alias("a"), F.array_distinct(right).alias("b")), lambda s: F.when(
        F.size(s["a"]) + F.size(s["b"]) == 0, F.lit(1.0)).otherwise(
        2.0 * F.size(F.array_intersect(s["a"], s["b"])) / F.greatest(F.size(s["a"]) + F.size(s["b"]), F.lit(1))))


def digest(hashes: Column) -> Column:
    """A short text that is equal for equal fingerprints."""
    return F.md5(F.array_join(hashes.cast("array<string>"), ","))


def with_next_document(docs: DataFrame, carried: dict[str, Column]) -> DataFrame:
    """Rows of (doc_id, text), plus the ``carried`` columns, each with ``next_*`` copies from the row
    that follows in ascending order of doc_id (NULL first, equal ids by text); the first follows the last.

    Ids are dealt into ranges whose limits are ids of the table, one range being sorted in one task.
    The first row of a range is also sent to the range before it, which needs it as its last row's next.
    """
    spark = docs.sparkSession
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63))
    count = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit(i / count) for i in range(1, count)])
    least, inner = docs.agg(F.min(key), F.percentile_approx(key, shares, F.lit(20 * count))).first()
    limits = sorted({least, *(inner or [])} - {None}) or [0]
    last = len(limits) - 1
    bounds = F.lit(limits).cast("array<bigint>")
    strides = [2**i for i in reversed(range(len(limits).bit_length()))]
    # Binary search: how many limits are <= the id.
    reached = F.aggregate(F.lit(strides), F.lit(0), lambda n, step: F.when(
        F.get(bounds, n + step - 1) <= F.col("_key"), n + step).otherwise(n))
    own = F.struct(F.col("_range").alias("range"), F.lit(0).alias("copy"))
    before = F.struct(F.when(F.col("_range") == 0, last).otherwise(F.col("_range") - 1).alias("range"),
                      F.when(F.col("_range") == 0, 2).otherwise(1).alias("copy"))
    is_first = F.get(bounds, F.col("_range")) == F.col("_key")
    dealt = (docs.select("doc_id", "text", key.alias("_key"))
             .withColumn("_range", reached - 1)
             .withColumn("_to", F.explode(F.when(is_first, F.array(own, before)).otherwise(F.array(own))))
             .select("doc_id", "text", "_key", F.col("_to.range").alias("_range"), F.col("_to.copy").alias("_copy"))
             .repartition("_range")
             .select("*", *[c.alias(name) for name, c in carried.items()]))
    order = Window.partitionBy("_range").orderBy("_copy", "_key", "text")
    return (dealt.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in ("text", *carried)])
            .where("_copy = 0").drop("_key", "_range", "_copy"))


def fingerprints_with_edits(docs: DataFrame) -> DataFrame:
    """Per document its fingerprint, that of an edited text (its last half replaced by the beginning of
    the next document) and how alike they are.

    Reads doc_id and text only; a null text counts as empty, repeated rows stay separate rows."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), F.col("n_chars").cast("int") - half),
                      F.substr("next_text", F.lit(1), half))
    return (with_next_document(texts, {"hashes": fingerprint(F.col("text"))["hashes"]})
            .withColumn("n_chars", F.char_length("text").cast("long"))
            .select("doc_id", "n_chars", "hashes", "next_hashes", edited.alias("edited"))
            .select("*", fingerprint(F.col("edited"))["hashes"].alias("edited_hashes"))
            .select("doc_id", "n_chars",
                    F.sha2("edited", 256).alias("edited_sha256"),
                    digest(F.col("hashes")).alias("fingerprint"),
                    digest(F.col("edited_hashes")).alias("edited_fingerprint"),
                    likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
                    likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next")))

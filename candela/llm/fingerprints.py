"""Document fingerprints from closed syncmers of words.

A run of ``WORDS`` words is an anchor if, of the words in it, the first or the
last has the smallest hash; of equal ones the leftmost counts. Runs are short, so
that short texts have anchors that survive an edit too. Whether a run is chosen depends on its own words
only, so an edit moves or removes no anchor outside it, and the anchors that
two texts share, in text order, show which passages match and where. Everything is
column expressions: a text never leaves the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = 3
#: Where words end: at white space, after each character of a script written without
#: spaces, and after some characters that follow 15 others without white space.
ENDS = (r"\s+|(?<=[\u0E00-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}])(?=\S)"
        r"|(?<=[AEIOUYaeiouy0-4])(?<=\S{16})(?=\S)")


def _with(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, also where ``body`` uses it in a loop."""
    return F.transform(F.array(value), body)[0]


def anchors(text: Column) -> Column:
    """The text's anchors as 32-bit hashes in text order. Where
    words end (``ENDS``) depends on the characters just around. A text without an anchor
    (such as one with fewer words) has one for the whole of it, and an empty text none."""
    last = WORDS - 1

    def pick(hashes: Column) -> Column:
        # comparisons with single elements stop at the first that fails, so most positions cost one or two
        def at(i: Column, k: int) -> Column:
            return F.get(hashes, i + k)

        return F.array_compact(F.transform(hashes, lambda first, i: F.when(
            reduce(lambda a, b: a & b, [first <= at(i, k) for k in range(1, last + 1)])
            | reduce(lambda a, b: a & b, [at(i, last) < at(i, k) for k in range(last)]),
            F.hash(first, *[at(i, k) for k in range(1, last + 1)]))))

    def of(words: Column) -> Column:
        hashes = F.transform(words, lambda word: F.hash(word))
        whole = F.when(F.char_length(text) > 0, F.array(F.hash(text))).otherwise(F.array().cast("array<int>"))
        return _with(_with(hashes, pick), lambda found: F.when(F.size(found) > 0, found).otherwise(whole))

    return _with(F.split(text, ENDS), of)


def likeness(a: Column, b: Column) -> Column:
    """Shared distinct anchors as a share of all distinct anchors; two texts without any are alike."""
    return _with(F.size(F.array_union(a, b)), lambda n: F.when(n == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / n))


def compare_with_next(documents: DataFrame, edited: "callable", ranges: int | None = None) -> DataFrame:
    """Each text's fingerprint beside that of an edited text and of the next document.

    Documents follow each other by descending doc_id, and the first follows the
    last; rows with equal ids by a hash of their text, rows without id at the
    end. ``edited`` makes the edited text from the columns text and next text. Returns doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next. A null text counts as empty.

    The table is cut at ids that split it evenly. The document at a cut also goes
    to the range before it, whose last document it follows, so no task needs
    more than its range and texts are shuffled once.
    """
    spark = documents.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit(i / ranges) for i in range(1, ranges)] or [F.lit(0.5)])
    cuts, top = documents.select(F.percentile_approx("doc_id", shares, F.lit(100 * ranges)), F.max("doc_id")).first()
    cuts = sorted(set(cuts or []) - {top})
    cut = F.array(*[F.lit(c) for c in cuts]).cast("array<bigint>")
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    own = F.coalesce(F.size(F.filter(cut, lambda c: c < F.col("doc_id"))), F.lit(0))
    here = F.struct(own.alias("range"), F.lit(0).alias("extra"))
    after = F.when(F.col("doc_id") == F.lit(top), F.struct(F.lit(0).alias("range"), F.lit(2).alias("extra"))).when(
        F.array_contains(cut, F.col("doc_id")), F.struct((own + 1).alias("range"), F.lit(1).alias("extra")))
    placed = rows.withColumn("_at", F.explode(F.array_compact(F.array(here, after)))).select("doc_id", "text", "_at.*")
    following = Window.partitionBy("range").orderBy("extra", F.desc_nulls_last("doc_id"), "_hash")
    changed = placed.withColumn("_hash", F.xxhash64("text")).withColumn("_next", F.coalesce(F.lead("text").over(following), F.lit("")))
    changed = changed.withColumn("_edited", edited(F.col("text"), F.col("_next")))
    marked = changed.select("doc_id", "range", "extra", "_hash", F.char_length("text").cast("long").alias("n_chars"), F.sha2("_edited", 256).alias("edited_sha256"),
                            anchors(F.col("text")).alias("_own"), F.when(F.col("extra") == 0, anchors(F.col("_edited"))).alias("_changed"))
    beside = marked.withColumn("_following", F.lead("_own").over(following)).where("extra = 0")
    return beside.select("doc_id", "n_chars", "edited_sha256", F.array_join(F.col("_own").cast("array<string>"), " ").alias("fingerprint"),
                         F.array_join(F.col("_changed").cast("array<string>"), " ").alias("edited_fingerprint"),
                         likeness(F.col("_own"), F.col("_changed")).alias("near_edited"),
                         likeness(F.col("_own"), F.coalesce("_following", F.array().cast("array<int>"))).alias("near_next"))

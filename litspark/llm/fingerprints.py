"""Document fingerprints from closed syncmers over words.

Of every ``k`` consecutive words the hashes of the ``s``-word strings inside are compared; the
``k`` words are an anchor if the smallest hash lies at their first or last string.  Whether a place is
an anchor depends on its own words only, so a passage has the same anchors wherever it stands, and
two texts can be matched position by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litspark.llm.tables import known_id, whole_text


def _with(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def anchors(text: Column, k: int = 5, s: int = 2) -> Column:
    """Hashes of a text's anchors in their order; a text that has none is one anchor as a whole."""
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")
    inner = k - s

    def pick(h: Column, p: Column) -> Column:
        at = F.filter(F.sequence(F.lit(0), F.size(h) - k), lambda i: F.least(p[i], p[i + inner]) <= F.least(
            *[p[i + j] for j in range(1, inner)]))
        return F.transform(at, lambda i: F.xxhash64(*[h[i + j] for j in range(k)]))

    def of_hashes(h: Column) -> Column:
        strings = F.transform(F.sequence(F.lit(0), F.size(h) - s), lambda i: F.xxhash64(*[h[i + j] for j in range(s)]))
        found = F.when(F.size(h) >= k, _with(strings, lambda p: pick(h, p)))
        return _with(found, lambda a: F.when(F.size(a) > 0, a).otherwise(F.array(F.xxhash64(text))))

    return _with(F.transform(words, lambda w: F.xxhash64(w)), of_hashes)


def as_text(hashes: Column) -> Column:
    """A fingerprint as a string: the low 32 bits of every anchor in hexadecimal."""
    return F.array_join(F.transform(hashes, lambda x: F.lpad(F.hex(x.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Shared anchors over all anchors of two texts, from 0 to 1."""
    shared = F.size(F.array_intersect(a, b))
    return _with(shared, lambda n: n / (F.size(F.array_distinct(a)) + F.size(F.array_distinct(b)) - n))


def _quantiles(rows: DataFrame, parts: int) -> list[int]:
    """Ascending ids that cut the rows into about equal parts."""
    if parts < 2:
        return []
    shares = ",".join(f"{k / parts:.9f}D" for k in range(1, parts))
    found = rows.agg(F.expr(f"percentile_approx(doc_id, array({shares}), {max(10_000, 10 * parts)})")).first()[0]
    return sorted(set(found))


def _place(value: Column, cuts: list[int]) -> Column:
    """How many of the ascending ``cuts`` are at most ``value``, by binary search."""
    if not cuts:
        return F.lit(0)
    known = F.split(F.lit(",".join(map(str, cuts))), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(cuts).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(known, at + step - 1) <= value, at + step).otherwise(at))


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              rows_per_range: int = 512) -> tuple[DataFrame, Window]:
    """``(doc_id, text, next_text, guest)`` by ascending id, the last row followed by the first.

    Ids are cut at their quantiles into ranges of about as many rows, at most 100,000.  Every range gets the first row of
    the range after it as a ``guest``, so neighbours meet without a global sort and texts move once.
    Also returns the window within which rows are neighbours.
    """
    rows = docs.select(known_id(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
    ranges = min(max(rows.count() // rows_per_range, 1), 100_000)
    rows = rows.withColumn("range", _place(F.col("doc_id"), _quantiles(rows, ranges)))
    heads = rows.groupBy("range").agg(F.min("doc_id").alias("doc_id"))
    everywhere = Window.orderBy("range")
    heads = heads.select("doc_id", F.coalesce(F.lag("range").over(everywhere), F.max("range").over(
        everywhere.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("range"))
    guests = rows.drop("range").join(F.broadcast(heads), "doc_id").select("doc_id", "text", "range")
    both = rows.withColumn("guest", F.lit(False)).unionByName(guests.withColumn("guest", F.lit(True)))
    neighbours = Window.partitionBy("range").orderBy("guest", "doc_id", F.xxhash64("text"))
    return both.withColumn("next_text", F.lead("text").over(neighbours)), neighbours


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and a copy whose second half comes from the next document.

    Shows how far fingerprints tell an edited text from an unrelated one: ``near_edited`` is the likeness
    to the edited copy, ``near_next`` to the next document.  Null text counts as empty, and a null id as
    the smallest long; rows with equal ids follow each other in a fixed order.
    """
    rows, neighbours = with_next(docs, id_col, text_col)
    half = F.floor(F.length("text") / 2).cast("int")
    rows = rows.withColumn("edited", F.when(~F.col("guest"), F.concat(
        F.substr("text", F.lit(1), F.length("text") - half), F.substr("next_text", F.lit(1), half))))
    rows = rows.select("range", "guest", "doc_id", "text", F.length("text").cast("long").alias("n_chars"), "edited",
                       anchors(F.col("text")).alias("own"))
    rows = rows.withColumn("next", F.lead("own").over(neighbours)).filter(~F.col("guest"))
    rows = rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "own", "next",
                       anchors(F.col("edited")).alias("changed"))
    return rows.select(F.col("doc_id").alias(id_col), "n_chars", "edited_sha256", as_text(F.col("own")).alias(
        "fingerprint"), as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"))

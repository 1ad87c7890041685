"""SpotSigs fingerprints in DataFrame functions: chains of content words that follow common words.

Common words are spread over running text but rare in headers, menus and
tables, so the chains after them describe a page's prose. A text's fingerprint
is the set of its chains' hashes. Sets of very different sizes cannot be alike,
which settles most comparisons before any intersection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Common words of English, German, French and Spanish that anchor a chain.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "das den der des die ein eine für ist mit nicht sich und von zu "
    "au dans des elle en est et la le les par pas pour que qui sur un une "
    "como con de del el las los no por se su una y"
).split()
_MARK = "\x01"


def fingerprint(text: Column, chain_words: int = 2, anchors: tuple[str, ...] | list[str] = ANCHORS) -> Column:
    """The sorted set of hashes of the text's chains.

    Words are runs of letters and digits, lower-cased. A chain is the next
    ``chain_words`` content words after a common word. A text without any chain
    has one hash, that of its words, so equal texts have equal fingerprints and
    only texts without words share the one of the empty text.
    """
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    common = "|".join(sorted(set(anchors), key=lambda w: (-len(w), w)))
    # Each common word becomes a mark on the next content word.
    marked = F.replace(F.regexp_replace(words, f" (?:{common})(?= )", f" {_MARK}"), F.lit(f"{_MARK} "), F.lit(_MARK))
    # Possessive, and once per run of marks: long runs of common words must not be tried again from each of them.
    chain = rf"(?<!{_MARK}){_MARK}++(?=([^ ]++{' [^ ]++' * (chain_words - 1)}))"
    chains = F.regexp_extract_all(marked, F.lit(chain), F.lit(1))
    hashes = F.array_sort(F.array_distinct(F.transform(chains, lambda c: F.hash(F.translate(c, _MARK, "")))))
    return F.when(F.size(hashes) > 0, hashes).otherwise(F.array(F.hash(F.trim(words))))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two fingerprints."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def as_text(prints: Column) -> Column:
    return F.array_join(prints.cast("array<string>"), " ")


def with_next(documents: DataFrame, id_column: str, text_column: str, blocks: int) -> DataFrame:
    """Every document's id, text and fingerprint beside those of the next document by id; the first follows the last.

    Ids are cut into ``blocks`` equal ranges, each sorted in a task of its own.
    The first document of every range is added at the end of the range before.
    Rows without an id come last.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(F.col(id_column).cast("long").alias("id"), text.alias("text"))
    low, high = documents.agg(F.min(F.col(id_column).cast("long")), F.max(F.col(id_column).cast("long"))).first()
    low, high = low or 0, high or 0
    width = (high - low) // blocks + 1
    rows = rows.withColumn("block", F.coalesce(F.floor((F.col("id") - low) / width).cast("int"), F.lit(blocks)))
    firsts = rows.groupBy("block").agg(F.min("id").alias("id"))
    order = Window.orderBy("block")
    firsts = firsts.select(
        "id", F.coalesce(F.lag("block").over(order), F.max("block").over(Window.partitionBy())).alias("before")
    )
    copies = rows.join(F.broadcast(firsts), rows.id.eqNullSafe(firsts.id)).select(  # one row per block
        rows.id, "text", F.col("before").alias("block")
    )
    both = rows.withColumn("copy", F.lit(0)).unionByName(copies.withColumn("copy", F.lit(1)))
    both = both.repartition("block").withColumn("prints", fingerprint(F.col("text")))
    inside = Window.partitionBy("block").orderBy("copy", F.asc_nulls_last("id"), F.xxhash64("text"))
    return both.select(
        "id", "text", "prints", "copy", F.lead("text").over(inside).alias("next_text"),
        F.lead("prints").over(inside).alias("next_prints"),
    ).filter("copy = 0").drop("copy")


def compare_with_edits(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited form of it, with their likeness and that to the next text.

    The edited text keeps the first half of the code points and goes on with as
    many of the next document's as the second half had. Returns the id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next.
    Null texts count as empty; a table of one row is its own next document.
    """
    blocks = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = with_next(documents, id_column, text_column, blocks)
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    rows = rows.withColumns({"n": n.cast("long"), "edited": edited})
    rows = rows.select("id", "n", "prints", "next_prints", "edited").withColumn("edited_prints", fingerprint(F.col("edited")))
    return rows.select(
        F.col("id").alias(id_column), F.col("n").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("prints")).alias("fingerprint"), as_text(F.col("edited_prints")).alias("edited_fingerprint"),
        likeness(F.col("prints"), F.col("edited_prints")).alias("near_edited"),
        likeness(F.col("prints"), F.col("next_prints")).alias("near_next"),
    )

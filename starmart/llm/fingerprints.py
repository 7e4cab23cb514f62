"""SpotSigs document fingerprints: chains of content words that follow common words.

Common words of running text (articles, prepositions, conjunctions) are anchors. The content words
after an anchor, up to the next one, are cut into chains of CHAIN words, the last of which may be
shorter. Each chain is a signature, so all content words count, also in tables, code and languages
without anchors; a fingerprint is the set of a text's signatures as 32-bit hashes. Two fingerprints are compared by their Jaccard similarity, which their sizes
bound, so only sets of like size need comparing. Everything is built from DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.ranking import add_global_rank, asc
from starmart.session import stored

CHAIN = 3
#: Common words of English, French, German and Spanish.
ANCHORS = (
    "the of and to in is that for it was with as on be by at this are from or an "
    "le la les des et en un une que pour dans est du au "
    "der die das und den von zu mit ist ein eine nicht auf "
    "el los las de del y se por con para"
).split()
#: Possessive, so that the matcher needs no stack for a long run.
_ANCHOR_RUN = f" (?:(?:{'|'.join(ANCHORS)}) )++"
#: Ids to a cell, when documents are put in order; ids are unique, so a cell never holds more rows than that.
CELL = 2_000


def signatures(text: Column) -> Column:
    """The sorted distinct signatures of a text; null and wordless texts have none.

    The begin of a text counts as an anchor, so that every text with a content word has some.
    """
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    chains = F.regexp_extract_all(F.regexp_replace(words, _ANCHOR_RUN, "\n"), F.lit(rf"[^ \n]+(?: [^ \n]+){{0,{CHAIN - 1}}}"), F.lit(0))
    return F.array_sort(F.array_distinct(F.transform(chains, lambda chain: F.hash(chain))))


def likeness(left: Column, right: Column) -> Column:
    """Jaccard similarity of two fingerprints; two without signatures are alike."""
    both = F.size(F.array_intersect(left, right))
    every = F.size(left) + F.size(right) - both
    return F.when(every == 0, 1.0).otherwise(both / every)


def following_cells(cells: DataFrame) -> DataFrame:
    """cell and next_cell, the next higher cell with rows, for every value of column cell; the lowest follows the highest."""
    placed = stored(add_global_rank(cells.distinct(), [asc("cell")], "place"))
    count = max(1, placed.count())
    before = (F.col("place") + F.lit(count - 2)) % count + 1
    return placed.join(placed.select(F.col("cell").alias("next_cell"), before.alias("place")), "place").drop("place")


def with_next(texts: DataFrame) -> DataFrame:
    """texts (doc_id, text, signatures) with next_text and next_signatures: the values of the row with the next higher doc_id.

    After the last row comes the first; null ids come first, and rows with equal ids are ordered by text. Rows are
    dealt to cells of consecutive ids and find their successors there; only the last row of a cell takes the first
    text of the next cell that has rows. The work a cell needs is thus the same at every size, and gaps cost nothing.
    """
    lowest = -(1 << 63)
    celled = texts.withColumn("cell", F.expr(f"coalesce(cast(doc_id as bigint), {lowest}) div {CELL}"))
    order = Window.partitionBy("cell").orderBy(F.asc_nulls_first("doc_id"), "text")
    firsts = celled.drop("signatures").withColumn("n", F.row_number().over(order)).where("n = 1")
    firsts = firsts.select(F.col("cell").alias("next_cell"), F.col("text").alias("first_text"))
    ahead = following_cells(celled.select("cell")).join(firsts, "next_cell").drop("next_cell")
    inside = celled.withColumns({"next_text": F.lead("text").over(order), "next_signatures": F.lead("signatures").over(order)})
    return inside.join(ahead, "cell").select(
        *texts.columns,
        F.coalesce("next_text", "first_text").alias("next_text"),
        F.coalesce(F.col("next_signatures"), signatures(F.col("first_text"))).alias("next_signatures"),
    )


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text (doc_id, text) and of an edited copy of it, and how alike they are.

    The copy's last floor(n_chars / 2) characters are replaced by the first as many, or all, of the
    next document. Returns doc_id, n_chars, edited (the copy), signatures, edited_signatures,
    near_edited (likeness of the text to its copy) and near_next (to the next document). A null
    text counts as empty. Equal texts have equal fingerprints.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ordered = with_next(texts.withColumn("signatures", signatures(F.col("text"))))
    n_chars = F.length("text").cast("bigint")
    kept, taken = F.length("text") - F.floor(F.length("text") / 2).cast("int"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), kept), F.substring("next_text", F.lit(1), taken))
    copied = ordered.select("doc_id", n_chars.alias("n_chars"), edited.alias("edited"), "signatures", "next_signatures")
    signed = copied.withColumn("edited_signatures", signatures(F.col("edited")))
    return signed.select(
        "doc_id",
        "n_chars",
        "edited",
        "signatures",
        "edited_signatures",
        likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"),
        likeness(F.col("signatures"), F.col("next_signatures")).alias("near_next"),
    )


def similar_pairs(fingerprints: DataFrame, least: float = 0.8) -> DataFrame:
    """left, right and likeness of all pairs of distinct fingerprints that are alike enough.

    fingerprints has key and signatures. Rows with equal signatures are one fingerprint, named by
    the smallest key; those without signatures are left out. Fingerprints are partitioned by set
    size so that partners lie in the same or the next partition, and only pairs that share one of
    their first signatures, few enough that no partner is missed, are compared.
    """
    one = fingerprints.where(F.size("signatures") > 0).groupBy("signatures").agg(F.min("key").alias("key"))
    size = F.size("signatures")
    band = F.floor(F.log(size.cast("double")) / -math.log(least)).cast("int")
    first = F.slice("signatures", F.lit(1), (size - F.ceil(size * least - 1e-9) + 1).cast("int"))
    keyed = one.select("key", "signatures", band.alias("band"), F.explode(first).alias("signature"))
    left = keyed.select(F.col("key").alias("left"), F.col("signatures").alias("a"), F.explode(F.array("band", F.col("band") + 1)).alias("band"), "signature")
    right = keyed.select(F.col("key").alias("right"), F.col("signatures").alias("b"), "band", "signature")
    sizes = (F.size("a") >= least * F.size("b")) & (F.size("b") >= least * F.size("a"))
    ordered = (F.size("a") < F.size("b")) | ((F.size("a") == F.size("b")) & (F.col("left") < F.col("right")))
    pairs = left.join(right, ["band", "signature"]).where(sizes & ordered).dropDuplicates(["left", "right"])
    return pairs.select("left", "right", likeness(F.col("a"), F.col("b")).alias("likeness")).where(F.col("likeness") >= least)

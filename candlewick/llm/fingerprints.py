"""Document fingerprints: bottom-k sketches of word shingle hashes.

A sketch is the sorted array of a text's ``SKETCH_SIZE`` smallest shingle
hashes.  Sketches of parts merge into that of the whole, and two sketches
estimate resemblance, containment and numbers of distinct shingles.  All
functions are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

#: Bits of a hash; the fingerprint writes six bytes as eight letters.
HASH_BITS = 48


def word_hashes(text: Column) -> Column:
    """Hash of each word of a text, in order; none for null."""
    words = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    return F.transform(F.filter(words, lambda word: word != ""), lambda word: F.xxhash64(word))


def shingle_hash(words: Column, at: Column) -> Column:
    """Hash of the five words from place ``at`` on; places past the end don't count."""
    return F.xxhash64(*[F.get(words, at + shift) for shift in range(SHINGLE_WORDS)])


def shingle_sketch(words: Column) -> Column:
    """The sketch of a text from its word hashes.

    A shingle is five words in a row; a shorter text is one shingle, a text
    without words has none.  ``words`` must be a column, as it is read often.
    """
    places = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0)))
    hashes = F.transform(places, lambda at: F.shiftrightunsigned(shingle_hash(words, at), 64 - HASH_BITS))
    smallest = F.slice(F.sort_array(F.array_distinct(hashes)), 1, SKETCH_SIZE)
    return F.when(F.size(words) > 0, smallest).otherwise(F.array().cast("array<bigint>"))


def fingerprint(sketch: Column) -> Column:
    """A sketch as text, eight letters for each hash."""
    digits = F.transform(sketch, lambda value: F.lpad(F.hex(value), HASH_BITS // 4, "0"))
    return F.base64(F.unhex(F.array_join(digits, "")))


def sketch_of(fingerprint_text: Column) -> Column:
    """The sketch that a fingerprint holds."""
    digits = F.hex(F.unbase64(fingerprint_text))
    width = HASH_BITS // 4
    places = F.sequence(F.lit(0), F.length(digits).cast("int") - width, F.lit(width))
    read = F.transform(places, lambda at: F.conv(F.substring(digits, at + 1, F.lit(width)), 16, 10).cast("long"))
    return F.when(F.length(digits) > 0, read).otherwise(F.array().cast("array<bigint>"))


def merged(left: Column, right: Column) -> Column:
    """The sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, SKETCH_SIZE)


def resemblance(left: Column, right: Column) -> Column:
    """Estimated share of common shingles among all of both texts; 1 for two empty sketches."""
    union = merged(left, right)
    common = F.size(F.array_intersect(union, F.array_intersect(left, right)))
    return F.when(F.size(union) == 0, 1.0).otherwise(common / F.size(union))


def distinct_shingles(sketch: Column) -> Column:
    """Estimated number of distinct shingles; exact while the sketch isn't full."""
    largest = F.element_at(sketch, -1).cast("double") / float(1 << HASH_BITS)
    return F.when(F.size(sketch) < SKETCH_SIZE, F.size(sketch).cast("double")).otherwise((SKETCH_SIZE - 1) / largest)


def containment(left: Column, right: Column) -> Column:
    """Estimated share of the left text's shingles that the right text has; 1 for an empty left."""
    alike = resemblance(left, right)
    common = alike / (1 + alike) * (distinct_shingles(left) + distinct_shingles(right))
    return F.when(F.size(left) == 0, 1.0).otherwise(F.least(common / distinct_shingles(left), F.lit(1.0)))


def merge_sketches(rows: DataFrame, sketch: str, by: str) -> DataFrame:
    """One sketch for each value of ``by``; every partition keeps only its smallest hashes."""
    hashes = rows.select(by, F.explode(sketch).alias("hash")).distinct()
    rank = F.row_number().over(Window.partitionBy(by).orderBy("hash"))
    smallest = hashes.withColumn("rank", rank).filter(F.col("rank") <= SKETCH_SIZE)
    return smallest.groupBy(by).agg(F.sort_array(F.collect_list("hash")).alias(sketch))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add ``sketch`` to ``docs`` (text); a null text counts as empty, all rows and other columns stay."""
    whole = F.struct(*docs.drop("sketch").columns).alias("row")
    hashed = docs.select(whole, word_hashes(F.col("text")).alias("words"))
    return hashed.select("row", shingle_sketch(F.col("words")).alias("sketch")).select("row.*", "sketch")

"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target in words.  Every document is taken whole as many
times as the target holds the source; the rest of the target is a sample.
For it, documents are ranked by random odds over their inclusion odds, and
the best ranked are taken until the words are used up.  Documents too long for
the words still missing are passed over, and at the end one more is taken if
that comes nearer to the target.  Ranks come from a hash of the document, so a
rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.session import stored

WORD = r"[^\x20\x09-\x0D]+"

#: Rank ranges per source, so that no task sorts a whole source.
RANGES = 1024

#: Rows up to which a table of sources goes to every task, so that a large source needn't go to one.
FEW_ROWS = 100_000

#: Times that the words still missing are offered to documents short enough.
OFFERS = 4


def word_count(text: Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_key(seed: int) -> Column:
    """Stands for a document in random choices; equal for equal documents."""
    return F.xxhash64("doc_id", "text", F.lit(seed))


def source_targets(sizes: DataFrame, weights: list[float], most_copies: float = 3.0) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    Sources in code point order, null last, get the ``weights`` in turn and
    share the words of all sources by them.  No target exceeds ``most_copies``
    times its source; the excess goes to the others by weight.  That is
    ``min(limit, level * weight)`` at one common level: sources reach their
    limits in the order of limit over weight, so running sums give the level.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    reached = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = reached.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * F.lit(float(most_copies)))
        .withColumn("ratio", F.col("limit") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything).cast("double"))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everything))
        .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))))
        .select("source", "source_size", "target")
    )


def odds(chance: Column) -> Column:
    return chance / (1 - chance)


def for_all_tasks(table: DataFrame, rows: int) -> DataFrame:
    """``table``, broadcast if it has few rows; otherwise Spark joins it by key and splits large keys."""
    return F.broadcast(table) if rows <= FEW_ROWS else table


def running_words(docs: DataFrame, sources: int) -> DataFrame:
    """Add ``words_before``: the words of the source's better ranked rows.

    Rows are summed within narrow ranges of rank, and ranges by their totals.
    They are dealt out by range, as a source may hold a third of all rows.
    """
    key = ["source", "range"]
    within = Window.partitionBy(*key).orderBy("rank", "doc_key", "row_key").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = docs.groupBy(*key).agg(F.sum("size").alias("words"))
    totals = totals.select(*key, F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base"))
    same = [F.col(f"a.{name}").eqNullSafe(F.col(f"b.{name}")) for name in key]
    return (
        docs.repartition(*key)
        .withColumn("inner", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .alias("a")
        .join(for_all_tasks(totals, sources * RANGES).alias("b"), same)
        .select("a.*", (F.col("inner") + F.col("base")).alias("words_before"))
        .drop("inner")
    )


def with_missing(ranked: DataFrame, sources: int) -> DataFrame:
    """Add ``missing``: the words that the source's target still lacks."""
    used = ranked.filter("taken").groupBy("source").agg(F.sum("size").alias("used"))
    missing = F.col("target") - F.col("certain") * F.col("source_size") - F.coalesce("used", F.lit(0))
    return (
        ranked.alias("a")
        .join(for_all_tasks(used, sources).alias("b"), F.col("a.source").eqNullSafe(F.col("b.source")), "left")
        .select("a.*", missing.alias("missing"))
    )


def mix_sources(docs: DataFrame, weights: list[float], most_copies: float = 3.0, seed: int = 7) -> DataFrame:
    """How often each document of ``docs`` (doc_id, text, source) is taken.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (words wanted of its source), ``copies`` and ``doc_key``.

    Documents without words count 0 and are taken with certain copies only.
    Null sources form one source, the last.  Repeated rows are documents of
    their own; equal rows rank next to each other.  Other columns are ignored;
    an empty table gives no rows.
    """
    sized = docs.select(
        "doc_id",
        "source",
        word_count(F.col("text")).alias("size"),
        document_key(seed).alias("doc_key"),
        F.monotonically_increasing_id().alias("row_key"),
    )
    sized = stored(sized, "mix-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, most_copies), "mix-targets")
    sources = targets.count()
    copies = F.coalesce(F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size")), F.lit(0.0))
    chance = (F.pmod(F.xxhash64("doc_key", F.lit("order")), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    ranked = (
        sized.alias("a")
        .join(for_all_tasks(targets, sources).alias("b"), F.col("a.source").eqNullSafe(F.col("b.source")))
        .select("a.*", "source_size", "target", copies.alias("ratio"))
        .withColumn("certain", F.floor("ratio"))
        .withColumn("part", F.col("ratio") - F.col("certain"))
        .withColumn("rank", odds(chance) / F.greatest(odds(F.col("part")), F.lit(1e-12)))
        .withColumn("range", F.floor(chance * RANGES).cast("int"))
        .withColumn("taken", F.lit(False))
    )
    for _ in range(OFFERS):
        open_ = with_missing(ranked, sources)
        fits = ~F.col("taken") & (F.col("size") > 0) & (F.col("size") <= F.col("missing"))
        offered = running_words(open_.filter(fits), sources)
        offered = offered.withColumn("taken", F.col("words_before") + F.col("size") <= F.col("missing"))
        ranked = stored(offered.drop("words_before").unionByName(open_.filter(~fits)).drop("missing"), "mix-ranks")
    nearer = with_missing(ranked, sources).filter("not taken and size > 0 and size < 2 * missing")
    nearest = F.min_by("row_key", F.struct(F.abs(F.col("size") - F.col("missing")), "rank", "doc_key", "row_key"))
    last = nearer.groupBy("source").agg(nearest.alias("row_key")).select("row_key", F.lit(True).alias("last"))
    ranked = ranked.join(last, "row_key", "left").withColumn("taken", F.col("taken") | F.coalesce("last", F.lit(False)))
    return ranked.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (F.col("certain") + F.col("taken").cast("long")).alias("copies"),
        "doc_key",
    )


def mixed_documents(docs: DataFrame, weights: list[float], most_copies: float = 3.0, seed: int = 7) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them; equal documents are all taken equally often."""
    copies = mix_sources(docs, weights, most_copies, seed).groupBy("doc_key").agg(F.max("copies").alias("copies"))
    whole = F.struct(*docs.columns).alias("row")
    taken = docs.select(document_key(seed).alias("doc_key"), whole).join(copies.filter("copies > 0"), "doc_key")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")

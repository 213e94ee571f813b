"""From raw documents to packed training sequences.

Each stage reads what the stage before it kept, as a table of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.jaccard import near_duplicates
from candlewick.llm.lines import remove_repeated_lines
from candlewick.llm.mixing import mixed_documents
from candlewick.llm.packing import pack_documents
from candlewick.llm.quality import judge_documents
from candlewick.llm.queries import SOURCE_WEIGHTS, vocabulary_file
from candlewick.session import new_run_dir, scratch_tables, spent_shuffles_removed, stored
from candlewick.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return judge_documents(docs).filter("kept").select(*docs.columns)


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that numbers its rows, as ids may repeat or be null, and that column's name."""
    number = "row_number"
    while number in docs.columns:
        number += "_"
    return docs.withColumn(number, F.monotonically_increasing_id()), number


def spare_copies(rows: DataFrame, number: str) -> DataFrame:
    """Numbers of all rows but the one with the lowest doc_id in each group of near duplicates."""
    spark = rows.sparkSession
    path = new_run_dir(spark, "spare-copies")
    with scratch_tables(spark), spent_shuffles_removed(spark):
        texts = rows.select(F.col(number).alias("doc_id"), "text")
        groups = near_duplicates(texts).filter("n_shingles > 0").select(F.col("doc_id").alias(number), "component_id")
        groups = stored(groups, "copy-groups")
        ranked = groups.join(rows.select(number, "doc_id"), number)
        order = F.struct(F.col("doc_id").isNull(), "doc_id", number)
        kept = ranked.groupBy("component_id").agg(F.min_by(number, order).alias(number))
        groups.join(kept, number, "left_anti").select(number).write.parquet(path)
    return spark.read.schema(f"{number} long").parquet(path)


def without_line_blocks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without repeated line blocks; those with nothing else in them go.

    Near duplicates of a lower document are left whole.  Cut down to the lines
    that differ, they would no longer look alike, and the next stage would keep
    their fragments.
    """
    rows, number = numbered(docs)
    rows = stored(rows, "numbered-documents")
    copies = spare_copies(rows, number)
    cleaned = remove_repeated_lines(rows, number).join(copies, number, "left_anti").filter(r"n_removed = 0 or text rlike '\\S'")
    cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns).unionByName(rows.join(copies, number, "left_semi").select(docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, that with the lowest doc_id; texts without words stay."""
    rows, number = numbered(docs)
    rows = stored(rows, "numbered-documents")
    return rows.join(spare_copies(rows, number), number, "left_anti").select(docs.columns)


def weighted_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources have their weights."""
    return mixed_documents(docs, SOURCE_WEIGHTS)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 1024."""
    return pack_documents(docs, vocabulary_file())


STAGES = [
    ("quality rules", good_documents),
    ("line blocks", without_line_blocks),
    ("near duplicates", one_of_each_group),
    ("source mix", weighted_mix),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, one after another, over the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

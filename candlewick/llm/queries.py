"""Ready jobs over the ``documents`` table of a folder, with production parameters."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.bpe import decode_tokens, encode_texts
from candlewick.llm.divergence import audit_sources
from candlewick.llm.jaccard import near_duplicates
from candlewick.llm.lines import remove_repeated_lines
from candlewick.llm.mixing import mix_sources
from candlewick.llm.packing import pack_documents
from candlewick.llm.passages import remove_repeated_passages
from candlewick.llm.quality import judge_documents
from candlewick.llm.sharding import shard_rows
from candlewick.llm.suffixes import remove_repeated_bytes
from candlewick.llm.trie import Trie, number_list_digests
from candlewick.sources.tables import read_table

#: Weights that sources get in turn, in code point order.
SOURCE_WEIGHTS = [5, 2, 1]


def vocabulary_file(folder: str | None = None) -> str:
    """The byte-level vocabulary file in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def without_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words that repeat."""
    left = remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", "kept_sha256")


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without line blocks that a lower document has, too."""
    return remove_repeated_lines(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in sequences of up to 1024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), vocabulary_file(), with_ids=False)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of all sources takes of each document."""
    mixed = mix_sources(read_table(spark, folder, "documents"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with shard counts at most one apart."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    sharded = shard_rows(docs)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that repeat."""
    left = remove_repeated_bytes(read_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text figures and the verdict of the quality rules for every document."""
    judged = judge_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.drop("text")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the bytes that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), ranks).drop("text")
    return decode_tokens(tokens, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def trie_nodes(trie: Trie) -> DataFrame:
    """All nodes of a conversation trie, with a digest of the numbers of the conversations that end there."""
    nodes = trie.nodes.withColumnRenamed("saved_words", "saved_tokens")
    alone = F.when(F.col("n_ends") > 0, F.col("conv_id").cast("string"))
    plain = nodes.filter("n_ends = 0 or n_convs = 1").withColumn("ends_sha256", F.sha2(F.coalesce(alone, F.lit("")), 256))
    listed = number_list_digests(trie.ends).withColumnRenamed("node_conv_id", "conv_id")
    many = nodes.filter("n_ends > 0 and n_convs > 1").join(listed, ["conv_id", "depth"], "left")
    return plain.unionByName(many.fillna(sha256(b"").hexdigest(), "ends_sha256")).drop("n_ends").withColumn("depth", F.col("depth").cast("long"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each apart."""
    return audit_sources(read_table(spark, folder, "documents"))

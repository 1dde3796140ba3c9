"""The operators applied to a folder of tables, with the columns that summarise their results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webloom.llm import (byte_pairs, filter_audit, hamming, mixing, near_duplicates, packing, personal_data, quality, sharding, substrings,
                         token_counts, token_files)
from webloom.session import scratch_dir
from webloom.sources.tables import read_table

BASE_KINDS = [kind.name for kind in personal_data.KINDS if kind.base]


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in every document, and how many there are of each common kind."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    count = lambda name: F.size(F.filter("found", lambda s: s["kind"] == name)).cast("bigint").alias(f"n_{name}")
    base = F.filter("found", lambda s: s["kind"].isin(BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without strings of 100 bytes that start earlier in the corpus."""
    left = substrings.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into token files, read these back and sum up each document's ids."""
    path = scratch_dir(spark, "token-files") + "/tokens"
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return token_files.token_file_checksums(spark, path)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of each document."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the verdict on every document; documents labelled good are the trusted ones."""
    trusted = read_table(spark, tables_dir, "labels").where("quality = 1")
    judged = quality.judge(read_table(spark, tables_dir, "documents"), trusted, ["doc_id"])
    return judged.select("document.doc_id", *judged.columns[1:])


def byte_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes, and every document's place in them."""
    docs = read_table(spark, tables_dir, "documents").withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    placed = sharding.shard_documents(docs, carry=["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def unigram_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under a unigram vocabulary.

    The pieces and scores come from a BPE model, whose scores are merge ranks.  The model itself cuts texts in another
    way, so these are not its own counts and do not tell how many tokens it would make.
    """
    vocabulary = token_counts.read_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), vocabulary)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces packed into sequences of at most 1024."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to, and its number of links."""
    return near_duplicates.near_duplicate_classes(read_table(spark, tables_dir, "documents")).drop("text_key")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings, by their signs, to every one whose id is divisible by 50."""
    codes = hamming.sign_codes(read_table(spark, tables_dir, "embeddings"))
    return hamming.nearest_codes(codes, codes.where("id % 50 = 0"))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document by a table of byte pair ranks, decode the ids again and sum up both."""
    tables = byte_pairs.BytePairs(byte_pairs.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))
    encoded = byte_pairs.encode_texts(read_table(spark, tables_dir, "documents"), tables, carry=["doc_id"])
    decoded = byte_pairs.decode_ids(encoded, tables)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source, alone and together, in every order of applying them."""
    return filter_audit.audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))

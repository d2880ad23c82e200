"""Queries that run each corpus operator with production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from bounceback.llm.corpus import text_or_empty
from bounceback.llm.decontamination import find_leaks
from bounceback.llm.exact_dedup import group_exact_duplicates
from bounceback.llm.language_id import fit_language_model, identify_languages
from bounceback.llm.main_text import extract_main_text
from bounceback.llm.packing import pack_pieces
from bounceback.llm.pii import KINDS, find_pii, fit_tagger
from bounceback.llm.secret_scan import (
    SECRET_PATTERNS,
    bootstrap_samples,
    fit_secret_model,
    scan_secrets,
)
from bounceback.llm.sharding import write_shards
from bounceback.llm.simhash import group_near_duplicates
from bounceback.llm.spans import summarize_spans
from bounceback.llm.suffix_dedup import remove_repeats
from bounceback.llm.tokens import tokenize_pieces
from bounceback.llm.toxicity import fit_toxicity, score_toxicity
from bounceback.storage.scratch import generate_scratch_path

SHARDS = 64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, is `fold`. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the secrets in each document: known pattern matches and random-looking tokens."""
    docs = read_table(spark, data_dir, "documents")
    scanned = scan_secrets(docs, fit_secret_model(bootstrap_samples(docs)))
    return scanned.select(
        "doc_id", *summarize_spans(col("secrets"), list(SECRET_PATTERNS))
    )


def pii_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the PII in each document, detected by regex rules and a tagger trained on their matches."""
    docs = read_table(spark, data_dir, "documents")
    tagger = fit_tagger(find_pii(docs, None))
    return find_pii(docs, tagger).select("doc_id", *summarize_spans(col("pii"), KINDS))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, holding out one of four folds from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    spans = transform(
        "spans", lambda span: concat_ws(":", span["lang"], span["start"], span["end"])
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        array_join(spans, ",").alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 200+ bytes and return per-document removal counts and a hash of the remainder."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum match scores."""
    scanned = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    score_fields = ("cosine", "lcs_share", "answer_share")
    return scanned.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        array_join("leaks.item_id", ",").alias("items"),
        *(
            coalesce(array_max(f"leaks.{name}"), lit(0.0)).alias(name)
            for name in score_fields
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of five folds from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    groups = group_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position."""
    chunks = tokenize_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 64 shards, then read them back and return each document's shard and text hash."""
    sharded_docs = write_shards(
        read_table(spark, data_dir, "documents"),
        generate_scratch_path(spark, "shards"),
        SHARDS,
    )
    n_bytes = octet_length(text_or_empty()).cast("long")
    digest = sha2(text_or_empty(), 256)
    return sharded_docs.select(
        "doc_id", "shard", "slot", n_bytes.alias("n_bytes"), digest.alias("text_sha256")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extracted main text of each web page and its character count."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )

"""Predefined corpus reports, each taking a Spark session and a data folder.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality)
and ``embeddings`` (vec_id, embedding), each as ``NAME.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paydown.llm import bpe
from paydown.llm.embedding_dedup import near_duplicate_vectors
from paydown.llm.language_id import fit_language_model
from paydown.llm.minhash import MinHash
from paydown.llm.minhash_dedup import near_duplicate_groups
from paydown.llm.packing import pack
from paydown.llm.quality import score_quality
from paydown.llm.secret_examples import generate_synthetic_findings
from paydown.llm.secret_scan import fit_secret_forest, mask_secrets
from paydown.llm.substring_dedup import remove_repeats
from paydown.llm.token_memo import tokenizer_file
from paydown.sources.tables import TableReader

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's neighbour count (cosine similarity >= 0.9), component and keep flag."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text, site and combined quality scores, and its keep flag.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    docs_df, labels_df = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    return score_quality(docs_df, labels_df, host=F.col("source"), path=F.col("lang"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    docs_df = read_table(spark, folder, "documents")
    return bpe.round_trip(docs_df, tokenizer_file(BYTE_TOKENIZER)).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each power-of-two chunk's position in its document, checksum and assigned sequence."""
    docs_df = read_table(spark, folder, "documents")
    return pack(docs_df, tokenizer_file(WORD_TOKENIZER), END_OF_DOCUMENT).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
        "batch_no",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's scored candidates, secret count and masked text digest."""
    forest = fit_secret_forest(generate_synthetic_findings(spark))
    masked_df = mask_secrets(
        read_table(spark, folder, "documents"), forest, path=F.col("source")
    )
    digest = F.sha2("text", 256).alias("masked_sha256")
    return masked_df.select("doc_id", "n_secrets", "findings", digest)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word spans seen in earlier documents and return word counts and a text digest."""
    deduped_df = remove_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    # Nearly all separators are already single spaces, so the pattern skips them.
    normalized = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2(normalized, 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and score, holding out 25% from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs_df = read_table(spark, folder, "documents").withColumn("held_out", is_held_out)
    model = fit_language_model(docs_df.filter(~F.col("held_out")))
    return model.predict(docs_df).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.85 on three-word shingles."""
    docs_df = read_table(spark, folder, "documents")
    return near_duplicate_groups(docs_df, MinHash(shingle_words=3, min_percent=85))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from the data folder."""
    return spark.read.parquet(TableReader(spark, folder).path(name))

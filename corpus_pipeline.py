"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All stages except
the last preserve the input columns and update ``n_chars`` when the text changes. Empty input
produces empty output. Texts are never truncated, regardless of length.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paydown.execution import materialize
from paydown.llm.language_id import fit_language_model, filter_known_languages
from paydown.llm.minhash import MinHash
from paydown.llm.minhash_dedup import drop_near_duplicates
from paydown.llm.packing import pack
from paydown.llm.queries import END_OF_DOCUMENT, WORD_TOKENIZER, read_table
from paydown.llm.secret_examples import generate_synthetic_findings
from paydown.llm.secret_scan import fit_secret_forest, mask_secrets
from paydown.llm.substring_dedup import remove_repeats
from paydown.llm.tables import stored_result
from paydown.llm.token_memo import tokenizer_file
from paydown.session import build_session


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the corpus.

    The model is trained on documents with a ``lang`` label. A null ``lang`` stays null and does not
    cause a row to be dropped. A language that shares most of its letter trigrams with a known
    language is classified as that language. Duplicate rows are kept or dropped together.
    """
    return filter_known_languages(docs, fit_language_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents sharing 80% of their 5-word shingles, keeping the lowest ``doc_id``.

    Rows with no ID or no words are retained, as are exact duplicates of a retained row.
    """
    return drop_near_duplicates(docs, MinHash(shingle_words=5, min_percent=80))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans that also occur under a lower ``doc_id``, and drop emptied documents.

    Rows with no ID or no words are unchanged. Duplicate rows are not matched against each other.
    """
    deduped_df = remove_repeats(_nest_passthrough_columns(docs))
    return _restore_passthrough_columns(
        deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    )


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in each document, retaining all rows, including null texts and duplicates."""
    forest = fit_secret_forest(generate_synthetic_findings(spark))
    return _restore_passthrough_columns(
        mask_secrets(
            _nest_passthrough_columns(docs), forest, path=F.col("document.source")
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token IDs into sequences of power-of-two length; null text yields only the end token."""
    return pack(docs, tokenizer_file(WORD_TOKENIZER), END_OF_DOCUMENT)


STAGES = [
    ("language_id", identify_languages),
    ("minhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing intermediate results as Parquet."""
    return _apply_stages(read_table(spark, sf_dir, "documents"), sf_dir)


def main() -> None:
    """Write the sequences of a data folder's documents as Parquet, in a folder per length."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("folder", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    arguments = parser.parse_args()
    run(build_session(), arguments.folder).write.parquet(
        arguments.output, partitionBy="length"
    )


@stored_result
def _apply_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    for stage in upstream_stages:
        docs = materialize(stage(docs.sparkSession, docs, sf_dir))
    return final_stage(docs.sparkSession, docs, sf_dir)


def _nest_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Nest passthrough columns in a struct to avoid name collisions with operator outputs."""
    passthrough = F.struct("*").withField("text", F.lit(""))
    return docs.select("doc_id", "text", passthrough.alias("document"))


def _restore_passthrough_columns(df: DataFrame) -> DataFrame:
    n_chars = F.coalesce(F.length("text").cast("long"), F.col("document.n_chars"))
    document = (
        F.col("document").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return df.select(document.alias("document")).select("document.*")


if __name__ == "__main__":
    main()

"""Language identification: logistic regression on TF-IDF weighted character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paydown.execution import broadcast_if_small, materialize, scratch_scope
from paydown.functions.constants import constant_array
from paydown.llm.ftrl import Ftrl, fit_temperature, softmax
from paydown.llm.tables import drawn, unique_column_name, sanitized_text
from paydown.llm.tasks import (
    Columns,
    map_arrow_partitions,
    map_texts,
    iter_text_chunks,
    make_text_udf,
)

UNDETERMINED = "und"
LONGEST_NGRAM = 3
FEATURE_BITS = 18
CALIBRATION_STRIDE = 5
HASH_FACTOR = np.uint32(0x9E3779B1)

# Treat a language's rarest trigrams, up to this fraction of its sample, as noise or foreign words.
RARE_TRIGRAM_FRACTION = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier whose size depends only on `FEATURE_BITS` and the number of languages.

    For each language, `usual` is a mask of its common trigrams, and `coverage` is the expected
    fraction of a new text's trigrams that are in that mask.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float
    usual: np.ndarray
    coverage: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its calibrated probability ``score``, based on the full ``text``.

        Null texts and texts without letters get ``und`` and 0, as do all texts if the model has no
        languages. Ties are broken by language name. Rows are classified independently. Existing
        ``lang_pred`` and ``score`` columns are overwritten; other columns pass through.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        temp_col = unique_column_name(docs, "language")

        def predict_batch(texts: pa.Array) -> Columns:
            return list(
                zip(
                    *map(broadcast_model.value.identify, texts.to_pylist()), strict=True
                )
            )

        predict_udf = make_text_udf(
            docs.sparkSession, predict_batch, "lang_pred string, score double"
        )
        outputs = {output: F.col(temp_col)[output] for output in ("lang_pred", "score")}
        return (
            docs.withColumn(temp_col, predict_udf(sanitized_text()))
            .withColumns(outputs)
            .drop(temp_col)
        )

    def identify(self, text: str) -> tuple[str, float]:
        """Return the most likely language of a text and its probability."""
        if not (self.languages and any(map(str.isalpha, text))):
            return UNDETERMINED, 0.0
        features, values = tf_idf(text, self.idf)
        logits = (values @ self.weights.take(features, axis=0)).astype(float)
        probabilities = softmax(logits / self.temperature)
        return self.languages[probabilities.argmax()], float(probabilities.max())

    def resembles(self, text: str, language: str) -> bool:
        """Check whether a text has at least half the expected trigram coverage for a language.

        The text must contain a letter. Unlike a class probability, coverage is independent of the
        other languages. A margin of two standard errors avoids rejecting very short texts.
        """
        label = self.languages.index(language)
        is_common = self.usual[label].take(_hash_ngrams(text)[-1])
        return bool(
            is_common.mean() + len(is_common) ** -0.5 >= self.coverage[label] / 2
        )


@scratch_scope()
def fit_language_model(
    docs: DataFrame, sample_per_language: int = 2_000, learner: Ftrl = Ftrl()
) -> LanguageModel:
    """Fit a classifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all such rows. Weights are fitted on at most
    `sample_per_language` distinct, untruncated texts per language, with every fifth held out for
    temperature calibration. If no rows qualify, the model has no languages.
    """
    labelled = docs.select(F.col("lang").cast("string"), sanitized_text())
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    idf = _compute_idf(labelled)
    examples = materialize(
        _featurize_examples(_sample_per_language(labelled, sample_per_language), idf)
    )
    languages = tuple(
        sorted(lang for (lang,) in examples.select("lang").distinct().collect())
    )
    label = F.array_position(constant_array(languages, "string"), F.col("lang")) - 1
    examples = examples.withColumn("label", label)
    common_trigrams, coverage = _find_common_trigrams(examples, len(languages))
    examples = examples.drop("trigrams")
    weights = learner.fit(examples.filter("NOT held_back"), len(idf), len(languages))
    temperature = _calibrate(examples.filter("held_back"), weights)
    return LanguageModel(
        languages, idf, weights, temperature, common_trigrams, coverage
    )


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Drop rows whose text has no letters or is not in one of the model's languages.

    A text must score at least `min_score` for its predicted language and pass the trigram coverage
    check. A model with no languages drops only rows without letters. The schema is unchanged.
    """
    if not model.languages:
        return docs.filter(sanitized_text().rlike(r"\p{L}"))
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def is_known_language(text: str) -> bool:
        language, score = broadcast_model.value.identify(text)
        return (
            score > 0
            and score >= min_score
            and broadcast_model.value.resembles(text, language)
        )

    def check_batch(texts: pa.Array) -> Columns:
        return [list(map(is_known_language, texts.to_pylist()))]

    filter_udf = make_text_udf(docs.sparkSession, check_batch, "stays boolean")
    return docs.filter(filter_udf(sanitized_text())["stays"])


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed n-grams of the lowercased text and their counts.

    Each run of non-letter ASCII characters is treated as a single space.
    """
    features = np.concatenate(_hash_ngrams(text)).astype(np.intp)

    # Map all occurrences of a feature to one of their indices to count them without sorting.
    index_buffer = _get_feature_index_buffer()
    index_buffer[features] = np.arange(len(features))
    counts = np.bincount(index_buffer.take(features))
    unique_indices = np.flatnonzero(counts > 0)
    return features[unique_indices], counts[unique_indices]


def tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's feature indices and L2-normalised TF-IDF values, using sublinear TF."""
    features, counts = ngram_counts(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return features, values / np.linalg.norm(values)


def _hash_ngrams(text: str) -> list[np.ndarray]:
    """Return hashed n-grams in text order, with one array per n-gram length starting at 1."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_word_char = (code_points > 0x7F) | (code_points - ord("a") < 26)
    keep_mask = np.concatenate([[True], is_word_char[1:] | is_word_char[:-1]])
    code_points = (code_points * is_word_char + 1).compress(keep_mask)
    hashes = [code_points * HASH_FACTOR]
    for n in range(1, LONGEST_NGRAM):
        hashes.append((hashes[-1][:-1] + code_points[n:]) * HASH_FACTOR)
    return [hashed >> (32 - FEATURE_BITS) for hashed in hashes]


@cache
def _get_feature_index_buffer() -> np.ndarray:
    return np.zeros(2**FEATURE_BITS, np.intp)


def _compute_idf(texts: DataFrame) -> np.ndarray:
    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # The extra slot at the end holds the total document count.
        doc_freqs = np.zeros(2**FEATURE_BITS + 1, np.int64)
        for chunk in iter_text_chunks(batches):
            doc_freqs[-1] += len(chunk)
            for text in chunk["text"].to_pylist():
                doc_freqs[ngram_counts(text)[0]] += 1
        yield np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]

    counts = map_arrow_partitions(
        texts.select("text"), count_documents, "feature long, n long"
    )
    counts = counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    doc_freqs = np.zeros(2**FEATURE_BITS + 1)
    doc_freqs[counts["feature"].to_numpy()] = counts["n"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _sample_per_language(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to `sample_size` distinct texts per language, downsampling to keep ranking cheap.

    Duplicates of a text are sampled together, so the fraction is based on distinct texts. Basing
    it on row counts could drop every text of a language with a few heavily duplicated ones.
    """
    fraction = sample_size / F.approx_count_distinct("text")
    fractions = labelled.groupBy("lang").agg(fraction.alias("share"))
    downsampled = labelled.join(broadcast_if_small(fractions), "lang").filter(
        drawn(F.col("share"), "text")
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
    return (
        downsampled.select("lang", "text")
        .distinct()
        .withColumn("lot", F.xxhash64("lang", "text"))
        .withColumn("rank", rank)
        .filter(F.col("rank") <= sample_size)
        .select(
            "lang",
            "lot",
            (F.col("rank") % CALIBRATION_STRIDE == 0).alias("held_back"),
            "text",
        )
    )


def _featurize_examples(sample: DataFrame, idf: np.ndarray) -> DataFrame:
    def featurize(chunk: pa.RecordBatch) -> Columns:
        texts = chunk["text"].to_pylist()
        vectors = [tf_idf(text, idf) for text in texts]
        features = [features.astype(np.int32) for features, _ in vectors]
        values = [values for _, values in vectors]
        trigrams = [
            np.unique(_hash_ngrams(text)[-1]).astype(np.int32) for text in texts
        ]
        return *chunk.drop_columns("text").columns, features, values, trigrams

    schema = "lang string, lot long, held_back boolean, features array<int>, values array<float>"
    return map_texts(sample, featurize, f"{schema}, trigrams array<int>")


def _find_common_trigrams(
    examples: DataFrame, n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    trigrams = examples.select("label", F.explode("trigrams").alias("trigram"))
    counts = trigrams.groupBy("label", "trigram").count().toArrow()
    doc_freqs = np.zeros((n_languages, 2**FEATURE_BITS), np.int32)
    doc_freqs[counts["label"].to_numpy(), counts["trigram"].to_numpy()] = counts[
        "count"
    ].to_numpy()
    is_common = np.zeros(doc_freqs.shape, bool)
    coverage = np.zeros(n_languages)
    for label, freqs in enumerate(doc_freqs):
        sorted_freqs = np.sort(freqs)
        min_freq = sorted_freqs[
            np.searchsorted(sorted_freqs.cumsum(), RARE_TRIGRAM_FRACTION * freqs.sum())
        ]
        is_common[label] = freqs >= min_freq
        # Trigrams seen in only one text count as unseen, which lowers coverage for small samples.
        coverage[label] = freqs[is_common[label] & (freqs > 1)].sum() / freqs.sum()
    return is_common, coverage


def _calibrate(examples: DataFrame, weights: np.ndarray) -> float:
    def compute_logits(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            vectors = zip(batch["features"], batch["values"], strict=True)
            logits = [
                v.values.to_numpy() @ weights[f.values.to_numpy()] for f, v in vectors
            ]
            yield batch["label"], logits

    scored = map_arrow_partitions(
        examples, compute_logits, "label long, logits array<float>"
    ).toArrow()
    return fit_temperature(
        np.array(scored["logits"].to_pylist()), scored["label"].to_numpy()
    )

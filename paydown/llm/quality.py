"""Document quality scoring using hierarchical empirical Bayes over hosts and paths.

A host's rate of good documents has a beta prior centred on the corpus rate, and a path's rate has
one centred on its host's. Prior strengths are estimated from the variance between hosts and
between paths. A document's prior is its path's posterior, which is updated with the text
classifier's evidence to give its score. Sparse sites are therefore shrunk towards the parent
level, while estimates for large sites are dominated by their own data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paydown.execution import broadcast_if_small, materialize
from paydown.llm.quality_signals import DocumentClassifier, text_signals
from paydown.llm.tables import stored_result, sanitized_text
from paydown.llm.tasks import make_text_udf

# Bounds on prior strength, as a pseudo-count of documents.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1e6


@stored_result
def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    min_score: float = 0.5,
    max_training_rows: int = 50_000,
) -> DataFrame:
    """Score each row of `docs`, training on the 0/1 ``quality`` in `labels`, joined on ``doc_id``.

    Columns: ``doc_id``, ``host``, ``path``, the probabilities of good quality ``text_score``
    (classifier only), ``host_prior``, ``path_prior`` and ``score``, and the ``kept`` flag. The
    classifier is fitted on at most `max_training_rows` labelled rows; the priors use all rows.

    A null text is treated as empty, and a text without words is never kept. A null host or path
    forms its own group. Null labels are ignored, and conflicting labels resolve to the minimum.
    Duplicate rows are each scored and counted. Other columns are ignored, and empty input gives
    empty output.
    """
    signals_udf = make_text_udf(
        docs.sparkSession, lambda texts: [text_signals(texts)], "all array<double>"
    )
    doc_signals = docs.select(
        "doc_id",
        host.cast("string").alias("host"),
        path.cast("string").alias("path"),
        signals_udf(sanitized_text())["all"].alias("signals"),
    )
    label = F.min((F.col("quality") > 0).cast("int")).alias("label")
    df = materialize(
        doc_signals.join(labels.groupBy("doc_id").agg(label), "doc_id", "left")
    )
    classifier = DocumentClassifier.fit(df.dropna(subset="label"), max_training_rows)

    df = df.withColumn("log_odds", classifier.log_odds("signals"))
    df = df.withColumn("text_score", _sigmoid(F.col("log_odds")))
    df = with_site_priors(df.withColumn("good", F.coalesce("label", "text_score")))
    log_likelihood_ratio = F.col("log_odds") - classifier.prior_log_odds
    prior = F.col("path_prior")
    score = _sigmoid(log_likelihood_ratio + F.ln(prior / (1 - prior)))
    passes_filter = (score >= min_score) & (F.col("signals")[0] > 0)
    output_cols = ("doc_id", "host", "path", "text_score", "host_prior", "path_prior")
    return df.select(*output_cols, score.alias("score"), passes_filter.alias("kept"))


def with_site_priors(df: DataFrame) -> DataFrame:
    """Add ``host_prior`` and ``path_prior`` to rows with ``host``, ``path`` and ``good`` (0 to 1).

    Both are leave-one-out estimates to avoid double counting: the host posterior excludes the
    row's own path, and the path posterior excludes the row itself.
    """
    good = F.col("good")
    df = df.withColumn("host_key", F.xxhash64("host"))
    df = df.withColumn("path_key", F.xxhash64("host_key", "path"))
    path_stats = df.groupBy("host_key", "path_key").agg(
        F.count("*").alias("n"),
        F.sum(good).alias("n_good"),
        F.sum(good * good).alias("squares"),
    )
    path_stats = materialize(path_stats)
    host_totals = F.sum("n").alias("host_n"), F.sum("n_good").alias("host_good")
    host_stats = materialize(path_stats.groupBy("host_key").agg(*host_totals))

    totals = (F.zeroifnull(F.sum(name)) for name in ("n", "n_good", "squares"))
    n, n_good, sum_squares = path_stats.agg(*totals).first()
    mean = (n_good + 1) / (n + 2)
    variance = (sum_squares + 1) / (n + 2) - mean**2
    corpus_totals = F.lit(max(n, 1)), F.lit(n_good)
    host_strength = _estimate_prior_strength(
        host_stats, "host_n", "host_good", *corpus_totals, variance
    )
    path_stats = path_stats.join(host_stats, "host_key")
    path_strength = _estimate_prior_strength(
        path_stats, "n", "n_good", F.col("host_n"), F.col("host_good"), variance
    )

    other_path_totals = F.col("host_good") - F.col("n_good"), F.col("host_n") - F.col(
        "n"
    )
    host_prior = _posterior_mean(*other_path_totals, F.lit(mean), host_strength).alias(
        "host_prior"
    )
    path_stats = broadcast_if_small(
        path_stats.select("path_key", "n", "n_good", host_prior)
    )
    other_row_totals = F.col("n_good") - good, F.col("n") - 1
    return (
        df.join(path_stats, "path_key")
        .withColumn(
            "path_prior",
            _posterior_mean(*other_row_totals, F.col("host_prior"), path_strength),
        )
        .drop("host_key", "path_key", "n", "n_good")
    )


def url_host(url: Column) -> Column:
    """Extract the lowercased host of a URL without ``www.``, or null if it has no host."""
    host = F.regexp_extract(
        F.lower(url), r"^[^/?#]*//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]+)", 1
    )
    return F.nullif(host, F.lit(""))


def url_section(url: Column) -> Column:
    """Extract the first directory of a URL path, or an empty string for a top-level page."""
    return F.regexp_extract(url, r"^[^/?#]*//[^/?#]*/([^/?#]+)/", 1)


def _estimate_prior_strength(
    groups: DataFrame,
    n_col: str,
    n_good_col: str,
    parent_n: Column,
    parent_good: Column,
    variance: float,
) -> float:
    """Estimate the strength of the groups' prior by the method of moments.

    If groups were random samples of their parents, each would add `variance` per degree of freedom
    to the squared deviation from the parent means. Any excess is between-group variance.
    """
    size = F.col(n_col)
    dof = 1 - F.col(n_col) / parent_n
    squared_deviation = size * (F.col(n_good_col) / size - parent_good / parent_n) ** 2
    excess = F.sum(squared_deviation - variance * dof)
    (between_variance,) = groups.agg(
        F.try_divide(excess, F.sum((size - 1) * dof))
    ).first()
    if not between_variance or between_variance < 0:
        return MAX_STRENGTH
    return min(max(variance / between_variance - 1, MIN_STRENGTH), MAX_STRENGTH)


def _posterior_mean(
    n_good: Column, n: Column, prior: Column, strength: float
) -> Column:
    mean = (n_good + strength * prior) / (n + strength)
    return F.least(F.greatest(mean, F.lit(1e-9)), F.lit(1 - 1e-9))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))

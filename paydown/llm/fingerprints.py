"""Document fingerprints by consistent weighted sampling (Ioffe, 2010), in built-in functions only.

A text is a bag of words, each weighted by its count. Two texts agree in any one sample with a
probability equal to their generalised Jaccard similarity: the sum of the words' smaller weights
over the sum of their larger ones.

For each word and sample the method draws ``r`` and ``c`` from Gamma(2, 1) and ``beta`` from
U(0, 1). Here they come from four hashed uniforms, as ``r = -ln(u1 u2)``, ``beta = -ln(u1) / r`` and
``c = -ln(u3 u4)``. The word's level ``t = floor(ln(weight) / r + beta)`` is then 0 whenever
``weight * u2 < 1``, and its key ``c / exp(r (t - beta + 1))`` equals ``c u2 (u1 u2)^t``. The word
with the least key wins, and the sample is 16 bits of that word and its level.

The least key is exponentially distributed, with the text's total weight as its rate. So a bound
that needs no logarithm shows that most words cannot win, and only the rest are worked out in full.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paydown.llm.tables import sanitized_text

# Winners are gathered a band to a row, which keeps the generated code small enough to compile.
BAND_SAMPLES = 16
SAMPLE_DIGITS = 4

# The least key is this many times its mean once in 500 million samples. That sample may then be
# another word's, which is thousands of times rarer than two samples agreeing by chance.
KEY_PRUNING_THRESHOLD = 20


def compute_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), n_samples: int = 64
) -> DataFrame:
    """The `keys` and the hexadecimal ``fingerprint`` of each whole ``text``.

    Words are what white space separates, unchanged. Null texts and texts without words share one
    fingerprint, which is unlike all others. Rows with equal keys, null included, give one row: the
    fingerprint of their words at each one's highest count, so repeats change nothing. Other
    columns are ignored, and no rows give no rows. Words are never shuffled, only samples.
    """
    if n_samples < 1 or n_samples % BAND_SAMPLES:
        raise ValueError(f"The number of samples must be a multiple of {BAND_SAMPLES}")
    own_names = [f"key_{number}" for number in range(len(keys))]
    terms = _weighted_terms(
        docs.select(*keys, sanitized_text()).toDF(*own_names, "text")
    )
    band = F.expr(f"sample DIV {BAND_SAMPLES}").alias("band")
    place = F.col("sample") % BAND_SAMPLES
    winners = (
        F.min(F.when(place == number, F.col("entry"))) for number in range(BAND_SAMPLES)
    )
    samples = (F.zeroifnull(winner).bitwiseAND(0xFFFF) for winner in winners)
    digits = F.concat(
        *(F.lpad(F.hex(sample), SAMPLE_DIGITS, "0") for sample in samples)
    )
    bands = (
        _sample_candidates(terms, n_samples)
        .groupBy(*own_names, band)
        .agg(digits.alias("digits"))
    )
    in_order = F.sort_array(F.collect_list(F.struct("band", "digits")))["digits"]
    whole = bands.groupBy(*own_names).agg(F.lower(F.array_join(in_order, "")))
    return whole.toDF(*keys, "fingerprint")


def fingerprint_similarity(ours: Column, theirs: Column) -> Column:
    """The share of samples in which two fingerprints agree: their texts' estimated similarity."""
    starts = F.sequence(F.lit(1), F.length(ours), F.lit(SAMPLE_DIGITS))
    ours, theirs, width = (
        ours.cast("binary"),
        theirs.cast("binary"),
        F.lit(SAMPLE_DIGITS),
    )
    agreeing = F.filter(
        starts, lambda at: ours.substr(at, width) == theirs.substr(at, width)
    )
    return F.array_size(agreeing) / F.array_size(starts)


def _weighted_terms(texts: DataFrame) -> DataFrame:
    """A row per distinct word: its hashed ``term``, its ``weight`` and the text's ``total``."""
    # Splitting a text without words gives one empty word, which no other text has.
    words = F.split(F.btrim("text", F.lit(" \t\n\v\f\r")), r"\s+")
    terms, total = F.col("terms"), F.col("total")
    places = F.sequence(F.lit(1), total)
    run_ends = F.filter(
        places, lambda end: (end == total) | (terms[end] != terms[end - 1])
    )
    weight = F.col("end") - F.zeroifnull(F.get("run_ends", F.col("run") - 1))
    return (
        texts.withColumn(
            "terms", F.sort_array(F.transform(words, lambda word: F.xxhash64(word)))
        )
        .withColumn("total", F.size(terms))
        .withColumn("run_ends", run_ends)
        .select("*", F.posexplode_outer("run_ends").alias("run", "end"))
        .withColumns({"term": terms[F.col("end") - 1], "weight": weight.cast("double")})
    )


def _sample_candidates(terms: DataFrame, n_samples: int) -> DataFrame:
    """A row per ``sample`` and word that may win it.

    Its ``entry`` has the key in the high bits and the sample in the low, so ``min`` picks both.
    """
    bits = F.col("bits")
    weight = F.col("weight")
    level = F.col("level")
    # The least keys hinge on the second uniform, which therefore gets the most bits.
    u1, u2, u3, u4 = (
        (F.shiftright(bits, shift).bitwiseAND(2**width - 1) + 0.5) * 2.0**-width
        for shift, width in ((0, 16), (16, 24), (40, 12), (52, 12))
    )
    at_bottom = weight * u2 < 1
    weighted_key_at_least = (1 - u3 * u4) * u2 * F.when(at_bottom, weight).otherwise(u1)
    key = -F.ln(u3 * u4) * u2 * F.when(at_bottom, 1.0).otherwise(F.pow(u1 * u2, level))
    sample = (bits.bitwiseAND(0xFFFF) + level).bitwiseAND(0xFFFF)
    higher_level = F.floor(F.ln(u1 / weight) / F.ln(u1 * u2))
    return (
        terms.withColumn("limit", KEY_PRUNING_THRESHOLD * weight / F.col("total"))
        .withColumn("sample", F.explode(F.sequence(F.lit(0), F.lit(n_samples - 1))))
        .withColumn("bits", F.xxhash64(F.col("term").bitwiseXOR(F.col("sample"))))
        .filter(weighted_key_at_least < F.col("limit"))
        .withColumn("level", F.when(at_bottom, 0).otherwise(higher_level))
        .withColumn("entry", F.shiftleft(F.floor(key * 2.0**42), 16).bitwiseOR(sample))
    )

"""Detect and mask secrets, using a random forest to filter out false positives.

A regex matches anything that could be a credential, and the forest scores each candidate. The
trees are stored in a constant array and traversed by one SQL expression, so a scan is a single
projection of built-in functions, with no shuffle and no Python UDFs.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paydown.execution import materialize, scratch_scope
from paydown.functions.constants import constant_array
from paydown.llm.secret_features import CANDIDATE_PATTERN, CONTEXT_CHARS, features
from paydown.llm.tables import let, unique_column_name, sanitized_text

MASK = "[SECRET]"


class Node(NamedTuple):
    """A decision tree node with child indices `below` and `above`. A leaf points to itself."""

    below: int = 0
    above: int = 0
    feature: int = 0
    threshold: float = 0.0
    vote: float = 0.0


@dataclass(frozen=True)
class SecretForest:
    """A random forest over `secret_features.features`, stored as a flat list of nodes."""

    nodes: tuple[Node, ...]
    roots: tuple[int, ...]
    depth: int

    def score(
        self, value: Column, before: Column, after: Column, path: Column
    ) -> Column:
        """Return the fraction of trees that classify the candidate as a secret."""
        schema = "below int, above int, feature int, threshold double, vote double"
        nodes = constant_array(
            (node._asdict() for node in self.nodes), f"struct<{schema}>"
        )

        def count_votes(feature_values: Column) -> Column:
            def descend(node: Column) -> Column:
                go_left = feature_values[node.feature] <= node.threshold
                return nodes[F.when(go_left, node.below).otherwise(node.above)]

            def add_vote(total: Column, root: Column) -> Column:
                steps = F.array_repeat(F.lit(0), self.depth)
                return (
                    total
                    + F.aggregate(
                        steps, nodes[root], lambda node, _: descend(node)
                    ).vote
                )

            return F.aggregate(constant_array(self.roots, "int"), F.lit(0.0), add_vote)

        return let(_feature_array(value, before, after, path), count_votes) / len(
            self.roots
        )


@scratch_scope()
def fit_secret_forest(
    findings: DataFrame,
    n_trees: int = 25,
    max_depth: int = 8,
    max_findings: int = 50_000,
) -> SecretForest:
    """Train on findings with ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

    Up to `max_findings` rows are sampled by hash. Rows with a null value or label are dropped, and
    other nulls are treated as empty strings. If no rows remain, the model flags every candidate.
    """
    input_cols = ("value", "before", "after", "path")
    labelled_df = findings.dropna(subset=["value", "is_secret"])
    sample_df = labelled_df.orderBy(F.xxhash64(*input_cols, "is_secret")).limit(
        max_findings
    )
    feature_values = _feature_array(*map(F.col, input_cols)).alias("known")
    train_df = materialize(
        sample_df.select(
            feature_values, F.col("is_secret").cast("double").alias("label")
        )
    )
    if train_df.isEmpty():
        return SecretForest((Node(vote=1.0),), roots=(0,), depth=0)
    classifier = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        minInstancesPerNode=3,
        featureSubsetStrategy="0.5",
        seed=0,
    )
    forest = classifier.fit(train_df.withColumn("features", array_to_vector("known")))
    nodes: list[Node] = []
    roots = [
        _parse_tree(iter(tree.toDebugString.splitlines()[1:]), nodes)
        for tree in forest.trees
    ]
    return SecretForest(tuple(nodes), tuple(roots), max_depth)


def mask_secrets(
    docs_df: DataFrame, forest: SecretForest, path: Column, min_score: float = 0.5
) -> DataFrame:
    """Replace each secret in ``text`` with `MASK`, and add ``n_secrets`` and ``findings``.

    Candidates scoring at least `min_score` are secrets. ``findings`` lists every candidate in
    text order with its ``length``, ``sha256``, ``score`` and ``is_secret``, but never its value.
    Each row's full text is scanned independently, so duplicates are preserved and empty input gives
    empty output. Null text stays null and has no findings, and a null `path` is treated as empty.
    Other columns pass through, except that existing ``n_secrets`` and ``findings`` are overwritten.
    """
    scan_name = unique_column_name(docs_df, "scan")
    scan = F.col(scan_name)
    values = F.regexp_extract_all(sanitized_text(), F.lit(CANDIDATE_PATTERN), 0)

    def split_and_score(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(sanitized_text(), CANDIDATE_PATTERN))
        return let(
            F.coalesce(gaps, F.array()), lambda gaps: score_candidates(values, gaps)
        )

    def score_candidates(values: Column, gaps: Column) -> Column:
        contexts = _extract_contexts(values, gaps)
        scores = F.zip_with(
            values, contexts, lambda v, c: forest.score(v, c.before, c.after, path)
        )
        return F.struct(
            values.alias("values"), gaps.alias("gaps"), scores.alias("scores")
        )

    def build_finding(value: Column, score: Column) -> Column:
        metadata = F.length(value).alias("length"), F.sha2(value, 256).alias("sha256")
        return F.struct(
            *metadata, score.alias("score"), (score >= min_score).alias("is_secret")
        )

    def mask_if_secret(value: Column, score: Column) -> Column:
        return F.when(score >= min_score, MASK).otherwise(value)

    replacements = F.zip_with(scan["values"], scan.scores, mask_if_secret)
    masked_text = F.array_join(
        F.zip_with(scan.gaps, replacements, lambda gap, v: F.concat_ws("", gap, v)), ""
    )
    # The generator blocks pushdown of downstream filters, which would evaluate the scan again.
    return (
        docs_df.withColumn(
            scan_name, F.explode_outer(F.array(let(values, split_and_score)))
        )
        .withColumn("findings", F.zip_with(scan["values"], scan.scores, build_finding))
        .withColumn(
            "n_secrets",
            F.size(F.array_remove("findings.is_secret", False)).cast("long"),
        )
        .withColumn(
            "text", F.when(F.col("n_secrets") > 0, masked_text).otherwise(F.col("text"))
        )
        .drop(scan_name)
    )


def _extract_contexts(values: Column, gaps: Column) -> Column:
    """Extract `CONTEXT_CHARS` of text ``before`` and ``after`` each value, including other values.

    Contexts are concatenated from adjacent gaps and values. Slicing by offset would be quadratic,
    because Spark scans a string from its start to find an offset. Values are never empty, so
    `CONTEXT_CHARS` values and their gaps always cover the context window.
    """
    window_size = 2 * CONTEXT_CHARS
    segments = F.flatten(
        F.zip_with(gaps, values, lambda gap, value: F.array(gap, value))
    )

    def build_contexts(suffixes: Column, prefixes: Column) -> Column:
        def get_context(_: Column, index: Column) -> Column:
            value_pos = 2 * index + 2
            start = F.greatest(value_pos - window_size, F.lit(1))
            before = _trailing_context(
                F.array_join(F.slice(suffixes, start, value_pos - start), "")
            )
            after = _leading_context(
                F.array_join(F.slice(prefixes, value_pos + 1, window_size), "")
            )
            return F.struct(before.alias("before"), after.alias("after"))

        return F.transform(values, get_context)

    suffixes = F.transform(segments, _trailing_context)
    prefixes = F.transform(segments, _leading_context)
    return let(
        suffixes,
        lambda suffixes: let(
            prefixes, lambda prefixes: build_contexts(suffixes, prefixes)
        ),
    )


def _leading_context(text: Column) -> Column:
    return F.substring(text, 1, CONTEXT_CHARS)


def _trailing_context(text: Column) -> Column:
    return F.substring(text, -CONTEXT_CHARS, CONTEXT_CHARS)


def _feature_array(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    before, after, path = (F.concat_ws("", part) for part in (before, after, path))
    return F.array(
        *features(
            value, _trailing_context(before), _leading_context(after), path
        ).values()
    )


def _parse_tree(lines: Iterator[str], nodes: list[Node]) -> int:
    """Parse an MLlib tree's ``toDebugString`` lines into `nodes` and return the root's index."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        nodes.append(
            Node(len(nodes), len(nodes), vote=float(line.removeprefix("Predict:")))
        )
    else:
        feature, threshold = re.fullmatch(
            r"If \(feature (\d+) <= (\S+)\)", line
        ).groups()
        left = _parse_tree(lines, nodes)
        _ = next(lines)
        right = _parse_tree(lines, nodes)
        nodes.append(Node(left, right, int(feature), float(threshold)))
    return len(nodes) - 1

"""An interpretable quality classifier based on a sparse rule ensemble (Friedman and Popescu, 2008).

Shallow trees are trained on statistics of labelled texts, and the path to each node becomes a candidate rule.
Lasso logistic regression selects a small subset of the rules. The result is compiled into one Spark column
expression, so scoring needs no model on the executors.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.llm import documents
from wearwatch.llm.batches import flatten_text_bytes
from wearwatch.llm.text_statistics import with_counts
from wearwatch.sources.storage import materialize

# Features available to the rules, as SQL expressions over the text count columns.
STATISTICS = {
    "words": "double(n_words)",
    "word_length": "word_chars / greatest(1, n_words)",
    "line_length": "n_words / greatest(1, n_lines)",
    "variety": "ln(1 + n_distinct_words) / ln(2 + n_words)",
    "top_word_share": "n_top_word / greatest(1, n_words)",
    "repeat_share": "n_repeat_words / greatest(1, n_words)",
    "dup_line_share": "n_dup_lines / greatest(1, n_lines)",
    "symbol_share": "n_symbols / greatest(1, word_chars)",
    "punctuation_share": "n_punctuation / greatest(1, word_chars)",
    "capital_share": "n_capitals / greatest(1, word_chars)",
    "digit_share": "n_digits / greatest(1, word_chars)",
}
_EXAMPLE_BATCH_SIZE = 16_384
_NEWTON_STEPS, _SWEEPS, _TOLERANCE = 25, 100, 1e-3
_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


@dataclass(frozen=True)
class RuleParams:
    """Training parameters. At most ``max_examples`` labelled ids are sampled; a larger lasso ``penalty`` keeps fewer rules."""

    max_examples: int = 200_000
    n_trees: int = 24
    max_depth: int = 3
    thresholds: int = 128
    penalty: float = 0.002
    seed: int = 42


def extract_tree_rules(debug_string: str) -> Iterator[str]:
    """Parse an MLlib tree's debug string and yield the SQL predicate for reaching each non-root node."""
    feature_names, path = list(STATISTICS), {}
    for indent, feature, comparison, threshold in _BRANCH_PATTERN.findall(debug_string):
        path = {
            depth: condition for depth, condition in path.items() if depth < len(indent)
        }
        path[len(indent)] = (feature_names[int(feature)], comparison, float(threshold))
        # Keep the deepest split for each feature and operator, since it is the tightest bound.
        bounds = {(name, op): value for name, op, value in path.values()}
        yield " AND ".join(
            f"{name} {op} {value!r}D" for (name, op), value in sorted(bounds.items())
        )


def _with_statistics(texts_df: DataFrame) -> DataFrame:
    passthrough_cols = texts_df.drop("text").columns
    return with_counts(texts_df).selectExpr(
        *passthrough_cols, *(f"{sql} AS {name}" for name, sql in STATISTICS.items())
    )


def _generate_candidate_rules(
    examples_df: DataFrame, n_examples: int, params: RuleParams
) -> list[str]:
    """Train a random forest and return its distinct rules, shortest first."""
    # Tree sampling depends on partitioning and row order, so derive both from the data for reproducibility.
    partitioned_df = examples_df.repartition(
        math.ceil(n_examples / _EXAMPLE_BATCH_SIZE), *examples_df.columns
    )
    features_df = partitioned_df.sortWithinPartitions(examples_df.columns).withColumn(
        "features", array_to_vector(F.array(*STATISTICS))
    )
    forest = RandomForestClassifier(
        numTrees=params.n_trees,
        maxDepth=params.max_depth,
        maxBins=params.thresholds,
        seed=params.seed,
    ).fit(features_df)
    rules = {
        rule for tree in forest.trees for rule in extract_tree_rules(tree.toDebugString)
    }
    return sorted(rules, key=lambda rule: (rule.count(" AND "), rule))


def _aggregate_rule_patterns(
    examples_df: DataFrame, rules: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the regression's sufficient statistics: rule activation patterns with their total and positive counts."""
    pattern = F.expr(
        f"concat({', '.join(f'if({rule}, X"01", X"00")' for rule in rules)})"
    ).alias("pattern")
    counts_df = examples_df.groupBy(pattern).agg(
        F.count("*").alias("n_all"), F.sum("label").alias("n_good")
    )
    table = counts_df.toArrow().sort_by("pattern")
    activations, _ = flatten_text_bytes(table["pattern"].combine_chunks())
    return (
        activations.reshape(-1, len(rules)),
        table["n_all"].to_numpy(),
        table["n_good"].to_numpy(),
    )


def fit_lasso_logistic(
    activations: np.ndarray, n_total: np.ndarray, n_positive: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the intercept and weights that minimise the mean log loss plus ``penalty`` times the weights' L1 norm.

    Uses coordinate descent on successive quadratic approximations (Friedman, Hastie and Tibshirani, 2010).
    """
    design = np.insert(activations, 0, 1, axis=1)
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        gradient = 0
        hessian = 0
        prev_weights = weights.copy()
        for start in range(0, len(design), _EXAMPLE_BATCH_SIZE):
            x, n, positives = (
                arr[start : start + _EXAMPLE_BATCH_SIZE].astype(float)
                for arr in (design, n_total, n_positive)
            )
            probability = 0.5 + 0.5 * np.tanh(x @ weights / 2)
            gradient += x.T @ (n * probability - positives) / n_total.sum()
            hessian += (
                (x.T * (n * np.maximum(probability * (1 - probability), 1e-5)))
                @ x
                / n_total.sum()
            )
        for j in np.tile(np.arange(len(weights)), _SWEEPS).tolist():
            rho = weights[j] * hessian[j, j] - gradient[j]
            if (
                delta := math.copysign(max(abs(rho) - penalty * (j > 0), 0), rho)
                / hessian[j, j]
                - weights[j]
            ):
                weights[j] += delta
                gradient += delta * hessian[j]
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights


@dataclass(frozen=True)
class RuleEnsemble:
    """Logistic model over SQL rules. The log-odds of label 1 are the ``intercept`` plus the matching rules' ``weights``."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, params: RuleParams = RuleParams()
    ) -> RuleEnsemble:
        """Train on ``labels`` as in ``documents.sample_labelled_texts``. The score is constant if a class is missing."""
        examples_df = materialize(
            _with_statistics(
                documents.sample_labelled_texts(docs, labels, params.max_examples)
            )
        )
        n_examples, n_positive = examples_df.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        rules = (
            _generate_candidate_rules(examples_df, n_examples, params)
            if 0 < n_positive < n_examples
            else []
        )
        if not rules:
            return cls(math.log((n_positive + 1) / (n_examples - n_positive + 1)), {})
        activations, *counts = _aggregate_rule_patterns(examples_df, rules)
        # Deduplicate rules that match exactly the same examples, keeping the shortest, so they don't split one weight.
        unique_indices = sorted(
            {
                activations[:, i].tobytes(): i for i in reversed(range(len(rules)))
            }.values()
        )
        intercept, *weights = fit_lasso_logistic(
            activations[:, unique_indices], *counts, params.penalty
        ).tolist()
        return cls(
            intercept,
            {rules[i]: weight for i, weight in zip(unique_indices, weights) if weight},
        )

    def column(self) -> Column:
        """Build an expression for the probability of label 1 from the columns named in ``STATISTICS``."""
        terms = [
            f"{self.intercept!r}D",
            *(f"if({rule}, {weight!r}D, 0D)" for rule, weight in self.weights.items()),
        ]
        return F.expr(f"1 / (1 + exp(-({' + '.join(terms)})))")

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id`` and ``score``, the predicted probability of label 1.

        A null or empty text is scored with all statistics 0, and a statistic equal to a threshold takes the
        ``<=`` branch. Ids are passed through, including nulls and duplicates. Other columns are ignored,
        and empty input returns no rows.
        """
        features_df = _with_statistics(documents.select_texts(docs, documents.doc_id()))
        return features_df.select("doc_id", self.column().alias("score"))

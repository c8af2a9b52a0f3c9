"""An interpretable quality classifier built from a few rules over text statistics (RuleFit).

Each root-to-node path in a random forest is a conjunction of threshold conditions. L1-regularized
logistic regression fits a weight to each of these rules and shrinks most to zero (Friedman and
Popescu, "Predictive learning via rule ensembles", 2008). The remaining rules compile into a single
column expression.
"""

from __future__ import annotations

import math
import operator
import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit, pmod, xxhash64

from quayside.llm.columns import resolve_labels, pack_rows, unpack_rows
from quayside.llm.text_statistics import SHARES, statistic, text_counts
from quayside.workspace import materialize_with_metrics, release

FEATURES = ("n_words", *SHARES)
MAX_TRAINING_ROWS = 100_000

_BRANCH_PATTERN = re.compile(
    r"^  ( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


class Condition(NamedTuple):
    """A threshold condition on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _feature_columns(counts: Column) -> dict[str, Column]:
    return {name: statistic(counts, name) for name in FEATURES}


def _rule_indicators(
    rules: Collection[Rule], features: Mapping[str, Column]
) -> list[Column]:
    """Return one indicator column per rule: 1 where the rule matches, otherwise 0."""
    predicates = {
        (name, above, threshold): (operator.gt if above else operator.le)(
            features[name], threshold
        )
        for name, above, threshold in set().union(*rules)
    }
    return [
        reduce(operator.and_, map(predicates.get, rule)).cast("double")
        for rule in rules
    ]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model of the log-odds of label 1: an intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, counts: Column) -> Column:
        """Return the probability of label 1 from a text's ``text_counts``."""
        indicators = _rule_indicators(self.weights, _feature_columns(counts))
        terms = map(operator.mul, indicators, self.weights.values())
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        lines = [
            f"{w:+.3f} if {' and '.join(map(str, rule))}"
            for rule, w in self.weights.items()
        ]
        return "\n".join([f"{self.intercept:+.3f} always", *lines])


def parse_tree_paths(debug_string: str) -> Iterator[Rule]:
    """Parse a tree's ``toDebugString`` and yield the conditions on the path to each node."""
    path: list[Condition] = []
    for indent, feature, comparison, threshold in _BRANCH_PATTERN.findall(debug_string):
        condition = Condition(
            FEATURES[int(feature)], comparison == ">", float(threshold)
        )
        path[len(indent) :] = [condition]
        # Keep only the last condition per feature and direction, since it implies the earlier ones.
        yield tuple(sorted({(c.feature, c.above): c for c in path}.values()))


def _sample_training_rows(
    labelled: DataFrame, total_rows: int, limit: int, seed: int
) -> DataFrame:
    """Sample up to ``limit`` rows, selected and sorted by hash to be independent of partitioning."""
    sample_key = pmod(xxhash64(lit(seed), "doc_id", "counts"), lit(2**40)) / 2**40
    sample = (
        labelled.where(sample_key * total_rows < limit).orderBy(sample_key).limit(limit)
    )
    return sample.withColumns(_feature_columns(col("counts"))).select(
        "label", *FEATURES
    )


def _assemble_features(sample: DataFrame, feature_cols: Iterable[Column]) -> DataFrame:
    return sample.select(
        "label", array_to_vector(array(*feature_cols)).alias("features")
    )


def fit_rule_ensemble(
    document_counts: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    training_rows: int = MAX_TRAINING_ROWS,
    num_trees: int = 16,
    max_depth: int = 4,
    penalty: float = 0.0005,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble on the output of ``compute_document_counts``.

    The target is the 0/1 column ``label`` of ``labels``. Training uses a uniform sample of at most
    ``training_rows`` labelled documents. IDs are used only as the join key and for sampling. Null
    labels are ignored and duplicate labels are resolved by vote. If the sample is missing a class
    or no tree splits, every text gets the smoothed positive rate as its score, which is 0.5 when
    there are no labels. A higher ``penalty`` produces fewer rules.
    """
    joined = document_counts.select("doc_id", "counts").join(
        resolve_labels(labels, label), "doc_id"
    )
    labelled, metrics = materialize_with_metrics(joined, rows=count("*"))
    sample, class_counts = materialize_with_metrics(
        _sample_training_rows(labelled, metrics["rows"], training_rows, seed),
        zeros=count_if(col("label") == 0),
        ones=count_if(col("label") == 1),
    )
    features = {name: col(name) for name in FEATURES}
    rules = []
    ensemble = RuleEnsemble(
        math.log((class_counts["ones"] + 1) / (class_counts["zeros"] + 1)), {}
    )
    if all(class_counts.values()):
        forest = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, maxBins=128, seed=seed
        )
        forest_model = forest.fit(_assemble_features(sample, features.values()))
        rules = sorted(
            {
                rule
                for tree in forest_model.trees
                for rule in parse_tree_paths(tree.toDebugString)
            }
        )
    if rules:
        lasso = LogisticRegression(
            elasticNetParam=1.0, regParam=penalty, standardization=False, tol=1e-4
        )
        lasso_model = lasso.fit(
            _assemble_features(sample, _rule_indicators(rules, features))
        )
        weights = zip(rules, lasso_model.coefficients.toArray().tolist())
        ensemble = RuleEnsemble(
            lasso_model.intercept, {rule: w for rule, w in weights if w}
        )
    release(labelled, sample)
    return ensemble


def with_scores(documents: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """Add a ``score`` column computed only from each row's text; null text is scored as empty."""
    return unpack_rows(
        pack_rows(documents, counts=text_counts()), score=ensemble.score(col("counts"))
    )

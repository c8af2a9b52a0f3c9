"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Fixed base rules drop texts that are too short or too repetitive. For the other rules, candidate
cutoffs are fitted on a third of the labelled documents and validated per stratum on the held-out
rest. If an exact binomial bound on the false rejection rate exceeds the limit, the cutoffs are
relaxed until it no longer does (Angelopoulos et al., "Learn then test", 2021).

The relaxations are nested, so fixed-sequence testing needs no correction across steps, and a
Bonferroni correction makes the guarantee hold in all strata simultaneously. It assumes that the
good labelled documents are an independent sample of their stratum's good documents.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    min_by,
    pmod,
    posexplode,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from quayside.llm.columns import resolve_labels, pack_rows, unpack_rows
from quayside.llm.runtime import apply_row_udf
from quayside.llm.text_statistics import compute_document_counts, statistic, text_counts
from quayside.operators.joins import split_by_bloom_filter
from quayside.workspace import materialize, materialize_with_metrics, release

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_CUTOFF_GRID_SIZE = 500
# How far each step moves all cutoffs towards 1, where they would reject nothing.
_RELAXATION_STEPS = (0.0, 0.01, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.75)


@dataclass(frozen=True)
class RiskPolicy:
    """Calibration settings that limit false rejections of good documents."""

    stratum: str = "lang"
    """The column to stratify by. The guarantee holds for each of its values, including null."""
    false_rejection: float = 0.05
    """The maximum rejection rate among a stratum's good documents that pass the base rules."""
    confidence: float = 0.95
    """The probability that the limit holds in all strata simultaneously."""
    rules: tuple[str, ...] = (
        "symbol_share",
        "capital_share",
        "digit_share",
        "exclamation_share",
        "echo_share",
        "dup_line_share",
    )
    """The ratio statistics that reject a text when they exceed their cutoffs."""
    good_weight: float = 10.0
    """How many bad documents a proposed cutoff must catch for each good one that it rejects."""


def binomial_upper_bound(events: int, trials: int, error: float) -> float:
    """Return the Clopper-Pearson upper bound on the event rate at significance level ``error``."""
    k = np.arange(events + 1)
    log_binom = np.append(0, np.log((trials - k[:-1]) / k[1:]).cumsum())
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        rate = (low + high) / 2
        cdf = np.exp(
            log_binom + k * np.log(rate) + (trials - k) * np.log1p(-rate)
        ).sum()
        low, high = (rate, high) if cdf > error else (low, rate)
    return high


def _fails_base_rules() -> Column:
    n_words = col("counts.n_words")
    n_repeated = col("counts.n_repeat_words")
    return (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words)


def _propose_cutoffs(labelled: DataFrame, policy: RiskPolicy) -> dict[str, float]:
    """Grid-search the best cutoff for each rule with a positive gain, taking the median on ties."""
    bins = [
        ceil(statistic(col("counts"), rule) * _CUTOFF_GRID_SIZE)
        for rule in policy.rules
    ]
    gain = when(col("label") == 1, -policy.good_weight).otherwise(1.0).alias("gain")
    exploded = labelled.select(posexplode(array(*bins)).alias("rule", "cell"), gain)
    gains = np.zeros((len(policy.rules), _CUTOFF_GRID_SIZE + 1))
    for rule, bin_index, total in (
        exploded.groupBy("rule", "cell").sum("gain").collect()
    ):
        gains[rule, bin_index] = total
    proposals = {}
    for rule, cutoff_gains in zip(
        policy.rules, gains.sum(axis=1, keepdims=True) - gains.cumsum(axis=1)
    ):
        if cutoff_gains.max() > 0:
            best_bins = np.flatnonzero(cutoff_gains == cutoff_gains.max())
            proposals[rule] = int(best_bins[len(best_bins) // 2]) / _CUTOFF_GRID_SIZE
    return proposals


def _relax_cutoffs(proposals: Mapping[str, float], step: float) -> dict[str, float]:
    return {rule: cutoff + step * (1 - cutoff) for rule, cutoff in proposals.items()}


def _evaluate_cutoffs(cutoffs: Mapping[str, float]) -> Column:
    """Build an aggregate struct of the cutoffs and the number of rows that exceed any of them."""
    violations = (
        statistic(col("counts"), rule) > cutoff for rule, cutoff in cutoffs.items()
    )
    cutoff_map = create_map(*(lit(part) for entry in cutoffs.items() for part in entry))
    return struct(
        cutoff_map.cast("map<string, double>").alias("cutoffs"),
        count_if(reduce(operator.or_, violations, lit(False))).alias("n_rejected"),
    )


def calibrate_cutoffs(
    doc_counts: DataFrame, labels: DataFrame, policy: RiskPolicy
) -> DataFrame:
    """Return the strictest certified ``cutoffs`` per ``stratum`` of ``compute_document_counts`` output.

    The cutoffs reject ``n_rejected`` of the stratum's ``n_good`` held-out documents, which bounds the
    true rate by ``risk_bound``. Strata with too few good labels to certify any cutoffs are omitted.
    """
    passing = doc_counts.where(~_fails_base_rules())
    labelled = materialize(passing.join(resolve_labels(labels, "quality"), "doc_id"))
    # Hashing the counts keeps duplicate texts in the same split, where they count as one trial.
    held_out = pmod(xxhash64("counts"), lit(3)) > 0
    proposals = _propose_cutoffs(labelled.where(~held_out), policy)
    held_out_good = (
        labelled.where(held_out & (col("label") == 1))
        .select("stratum", "counts")
        .distinct()
    )

    evaluations = array(
        *(
            _evaluate_cutoffs(_relax_cutoffs(proposals, step))
            for step in _RELAXATION_STEPS
        )
    )
    strata, metrics = materialize_with_metrics(
        held_out_good.groupBy("stratum").agg(
            count("*").alias("n_good"), evaluations.alias("trials")
        ),
        strata=count("*"),
    )
    alpha = lit((1 - policy.confidence) / max(metrics["strata"], 1))
    bound = apply_row_udf(
        binomial_upper_bound, "double", col("trial.n_rejected"), col("n_good"), alpha
    )
    step_result = struct("trial.cutoffs", "n_good", "trial.n_rejected", "risk_bound")
    certified = materialize(
        strata.select("stratum", "n_good", posexplode("trials").alias("step", "trial"))
        .withColumn("risk_bound", bound)
        .where(col("risk_bound") <= policy.false_rejection)
        .groupBy("stratum")
        .agg(min_by(step_result, "step").alias("strictest"))
        .select("stratum", "strictest.*")
    )
    release(labelled, strata)
    return certified


def _stratum_key(policy: RiskPolicy) -> Column:
    """Encode the stratum as a non-null join key."""
    return to_json(array(policy.stratum))


def _apply_quality_rules(
    doc_counts: DataFrame, cutoffs: DataFrame, policy: RiskPolicy
) -> DataFrame:
    violations = [
        when(statistic(col("counts"), rule) > col("cutoffs")[rule], rule)
        for rule in policy.rules
    ]
    return (
        doc_counts.join(cutoffs, "stratum", "left")
        .withColumn("base_failed", _fails_base_rules())
        .withColumn(
            "broken_rules", array_compact(array(*violations).cast("array<string>"))
        )
        .withColumn("kept", ~col("base_failed") & (size("broken_rules") == 0))
    )


def evaluate_quality(
    documents: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Evaluate every row, given ``labels`` with a ``doc_id`` and a ``quality`` (1 good, 0 bad).

    Returns ``doc_id``, the text's ``counts``, ``base_failed``, the calibrated ``broken_rules``,
    ``kept`` and the stratum's ``risk_bound``. A null or empty text fails the base rules, and a
    ratio equal to its cutoff passes. In a stratum that could not be certified, the bound is null
    and only the base rules apply. Calibration skips null labels and IDs and resolves duplicate
    labels by vote. Duplicate rows get the same result, and other columns are ignored.
    """
    doc_counts = materialize(
        compute_document_counts(documents, stratum=_stratum_key(policy))
    )
    results = _apply_quality_rules(
        doc_counts, calibrate_cutoffs(doc_counts, labels, policy), policy
    )
    return results.select(
        "doc_id", "counts", "base_failed", "broken_rules", "kept", "risk_bound"
    )


def drop_low_quality(
    documents: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` keeps, with all their columns.

    Calibration computes counts only for labelled texts. All rows are then filtered without a shuffle.
    """
    doc_id = col("doc_id").cast("long")
    texts = documents.select(doc_id, "text", _stratum_key(policy).alias("stratum"))
    labelled, _ = split_by_bloom_filter(texts, labels.select(doc_id), ["doc_id"])
    doc_counts = materialize(compute_document_counts(labelled, stratum=col("stratum")))
    cutoffs = calibrate_cutoffs(doc_counts, labels, policy)
    release(doc_counts)
    # Wrapping the counts in explode() stops the filter from recomputing them for each text.
    rows = pack_rows(
        documents, stratum=_stratum_key(policy), counts=explode(array(text_counts()))
    )
    return unpack_rows(_apply_quality_rules(rows, cutoffs, policy).where("kept"))

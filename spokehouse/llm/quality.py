"""Quality filtering by weak supervision.

Each rule is a labeling function that votes good or bad, or abstains. Expectation-maximization estimates
each rule's confusion matrix from the agreement between rules alone (Dawid and Skene, 1979). A document is
scored by its posterior probability of being good, so a single unreliable rule cannot reject it. The model
is fitted on corpus-wide counts per vote pattern, of which there are at most 3 ** len(rules).
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, get, lit, log, try_divide, when

from spokehouse.llm.text_signals import text_signals
from spokehouse.sources.scratch import stage

BAD, GOOD, ABSTAIN = 0, 1, 2

_MAX_RULES = 12
# Prior pseudo-counts of bad, good and abstain votes for each class. They assume rules are better than
# random, which makes the classes identifiable and stabilizes estimates on a small or entirely clean corpus.
_PRIOR_VOTES = np.array([[4.0, 0.1, 4.0], [0.1, 4.0, 4.0]])


def vote(is_bad: Column, is_good: Column | None = None) -> Column:
    """Build a rule that votes bad or good, and abstains when both conditions are false or null."""
    return (
        when(is_bad, BAD)
        .when(lit(False) if is_good is None else is_good, GOOD)
        .otherwise(ABSTAIN)
    )


def default_rules() -> dict[str, Column]:
    """Return the default rules over the ``text_signals`` columns, intended for space-delimited prose."""

    def per_word(signal: str) -> Column:
        return try_divide(signal, "n_words")

    lexical_diversity = try_divide(log("n_distinct_words"), log("n_words"))
    return {
        "symbols": vote(per_word("n_symbols") > 0.1),
        "stray_marks": vote(per_word("n_marked_words") > 0.15),
        "shouting": vote(per_word("n_shouted_words") > 0.3),
        "plain_words": vote(
            per_word("n_plain_words") < 0.55,
            per_word("n_plain_words").between(0.7, 0.95),
        ),
        "function_words": vote(
            per_word("n_short_words") < 0.1, per_word("n_short_words").between(0.2, 0.6)
        ),
        "word_length": vote(~per_word("word_chars").between(3, 10)),
        "variety": vote(lexical_diversity < 0.7),
        "repeated_phrases": vote(per_word("n_repeat_words") > 0.3),
        "repeated_lines": vote(per_word("n_dup_lines") > 0.02),
    }


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model holding the class priors and ``behaviour[rule, class, vote]``, each rule's P(vote | class)."""

    rules: tuple[str, ...]
    class_shares: np.ndarray
    behaviour: np.ndarray

    @staticmethod
    def fit(
        df: DataFrame, rules: Mapping[str, Column], tolerance: float = 1e-9
    ) -> "LabelModel":
        if not 0 < len(rules) <= _MAX_RULES:
            raise ValueError(f"between 1 and {_MAX_RULES} rules are needed")
        vote_pattern = sum(rule * 3**i for i, rule in enumerate(rules.values()))
        pattern_counts = np.array(
            sorted(df.groupBy(vote_pattern).count().collect()), np.int64
        ).reshape(-1, 2)
        votes = pattern_counts[:, :1] // 3 ** np.arange(len(rules)) % 3
        counts = pattern_counts[:, 1]
        one_hot_votes = np.eye(3)[votes]
        p_good = 0.9 * 0.25 ** (votes == BAD).sum(axis=1)
        delta = np.inf
        while delta > tolerance:
            weights = np.stack([1 - p_good, p_good], axis=1) * counts[:, None]
            class_priors = (weights.sum(axis=0) + 1) / (counts.sum() + 2)
            vote_probs = np.einsum("pc,prv->rcv", weights, one_hot_votes) + _PRIOR_VOTES
            vote_probs /= vote_probs.sum(axis=2, keepdims=True)
            log_joint = np.einsum(
                "prv,rcv->pc", one_hot_votes, np.log(vote_probs)
            ) + np.log(class_priors)
            prev_p_good = p_good
            p_good = np.exp(
                log_joint[:, GOOD] - np.logaddexp(log_joint[:, BAD], log_joint[:, GOOD])
            )
            delta = np.abs(p_good - prev_p_good).max(initial=0)
        return LabelModel(tuple(rules), class_priors, vote_probs)

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        joint = self.behaviour[:, :, :ABSTAIN] * self.class_shares[:, None]
        return dict(
            zip(
                self.rules,
                (np.trace(joint, axis1=1, axis2=2) / joint.sum(axis=(1, 2))).tolist(),
                strict=True,
            )
        )

    def probability_good(self, rules: Mapping[str, Column]) -> Column:
        log_ratios = np.log(self.behaviour[:, GOOD] / self.behaviour[:, BAD]).tolist()
        prior_log_odds = float(np.log(self.class_shares[GOOD] / self.class_shares[BAD]))
        total_log_ratio = sum(
            get(lit(weights), rules[name])
            for name, weights in zip(self.rules, log_ratios, strict=True)
        )
        return 1 / (1 + exp(-total_log_ratio - prior_log_odds))


def score_quality(
    documents: DataFrame, rules: Mapping[str, Column] | None = None
) -> tuple[DataFrame, LabelModel]:
    """Fit a label model and return the scored documents together with the model.

    The result has ``doc_id``, the text signals and ``quality``, the probability that the document is good.
    Rows with null or duplicate ids are included in both the fit and the result; other columns are ignored.
    Text without words has quality 0, long text is not truncated, and empty input yields an empty result.
    """
    rules = rules or default_rules()
    signals = stage(
        documents.select("doc_id", text_signals().alias("signals")).select(
            "doc_id", "signals.*"
        )
    )
    has_words = col("n_words") > 0
    model = LabelModel.fit(signals.where(has_words), rules)
    return (
        signals.withColumn(
            "quality", when(has_words, model.probability_good(rules)).otherwise(0.0)
        ),
        model,
    )

"""Quality filtering by weak supervision.

Each rule votes for a document, votes against it, or abstains. No labels are needed: expectation-maximization (Dawid
and Skene 1979) uses the agreement between rules to estimate how each votes on good and bad documents. Documents are
kept based on their posterior probability of being good, so a single unreliable rule cannot reject one on its own.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtide.functions.arrays import sigmoid
from showtide.llm.documents import sanitize_text
from showtide.llm.tables import store
from showtide.llm.text_signals import text_signals

AGAINST, ABSTAIN, FOR = 0, 1, 2

# Fitting collects one count per vote pattern to the driver; 12 rules can produce 531,441 patterns.
MAX_RULES = 12


@dataclass(frozen=True)
class Rule:
    """A labeling function defined by SQL predicates on the text signals. `against` takes precedence over `in_favor`."""

    name: str
    against: str
    in_favor: str = "false"

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.against), AGAINST)
            .when(F.expr(self.in_favor), FOR)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols > 0.2 * n_words", "n_symbols < 0.02 * n_words"),
    Rule(
        "plain_words", "n_plain_words < 0.75 * n_words", "n_plain_words > 0.9 * n_words"
    ),
    Rule(
        "stop_words", "n_stop_words < 0.06 * n_words", "n_stop_words > 0.18 * n_words"
    ),
    Rule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("capitals", "n_capital_words > 0.3 * n_words"),
    Rule("exclamations", "n_exclamations > 0.2 * n_words"),
    Rule(
        "sentences",
        "n_sentence_ends < 0.01 * n_words",
        "n_sentence_ends > 0.04 * n_words",
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 0.3 * n_words",
        "n_repeat_words < 0.1 * n_words",
    ),
    Rule("echoes", "n_echoes > 0.15 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
)

# Hard filter: documents that are too short or too repetitive are dropped regardless of the votes.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Prior vote probabilities. Rows are bad and good documents; columns are AGAINST, ABSTAIN and FOR.
_VOTE_PRIOR = np.array([[0.5, 0.4, 0.1], [0.02, 0.48, 0.5]])
_PRIOR_WEIGHT = 0.01


@dataclass(frozen=True)
class LabelModel:
    """Label model parameters: the class prior `good_share`, and P(vote | class) as `chances[rule, is_good, vote]`."""

    rules: Sequence[Rule]
    good_share: float
    chances: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        joint = self.chances * np.array([1 - self.good_share, self.good_share])[:, None]
        p_correct = joint[:, 0, AGAINST] + joint[:, 1, FOR]
        coverage = joint[:, :, [AGAINST, FOR]].sum(axis=(1, 2))
        return {
            rule.name: float(accuracy)
            for rule, accuracy in zip(self.rules, p_correct / coverage)
        }

    def log_odds(self) -> tuple[float, np.ndarray]:
        """Return the prior log odds of a good document and the log-likelihood ratio for each rule and vote."""
        return float(np.log(self.good_share / (1 - self.good_share))), np.log(
            self.chances[:, 1] / self.chances[:, 0]
        )

    def posterior(self) -> Column:
        """Return the posterior probability that a document is good, given its signals."""
        prior, weights = self.log_odds()
        evidence = [
            F.get(F.lit(rule_weights.tolist()), rule.vote())
            for rule, rule_weights in zip(self.rules, weights)
        ]
        return 1 / (1 + F.exp(-sum(evidence, F.lit(prior))))


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, the text signals, `votes_against` (rule names), `quality`, `base_failed` and `kept` per row.

    A document is kept if it passes the hard filter and its posterior `quality` is at least `threshold`. Null and empty
    texts have no words and fail. Null and duplicate ids are passed through, and every duplicate row counts in the fit.
    """
    signals = store(_compute_signals(docs, F.col("doc_id")))
    votes_against = F.array_compact(
        F.array(*[F.when(rule.vote() == AGAINST, rule.name) for rule in rules])
    )
    return _apply_label_model(
        signals.withColumn("votes_against", votes_against),
        fit(signals, rules),
        threshold,
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Filter `docs` to the rows that `score_quality` keeps. Signals are computed twice to avoid shuffling the text."""
    signals = _compute_signals(docs, F.struct("*").alias("row"))
    return (
        _apply_label_model(signals, fit(signals, rules), threshold)
        .filter("kept")
        .select("row.*")
    )


def fit(
    signals: DataFrame,
    rules: Sequence[Rule] = RULES,
    tolerance: float = 1e-9,
    max_iter: int = 1000,
) -> LabelModel:
    """Fit the label model by expectation-maximization on vote pattern counts aggregated in Spark.

    The prior is weighted as 1% of the documents, with a minimum of 10. Without it, a corpus with no bad documents
    would still be split into two classes.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Between 1 and {MAX_RULES} rules can vote, not {len(rules)}")
    pattern_rows = sorted(
        map(tuple, signals.groupBy(*[rule.vote() for rule in rules]).count().collect())
    )
    pattern_counts = np.array(pattern_rows, np.int64).reshape(-1, len(rules) + 1)
    votes = pattern_counts[:, :-1]
    counts = pattern_counts[:, -1]
    prior_strength = max(_PRIOR_WEIGHT * counts.sum(), 10)

    model = LabelModel(rules, 0.5, np.tile(_VOTE_PRIOR, (len(rules), 1, 1)))
    for _ in range(max_iter):
        prior, weights = model.log_odds()
        p_good = sigmoid(prior + weights[np.arange(len(rules)), votes].sum(axis=1))
        soft_counts = counts * np.stack([1 - p_good, p_good])
        vote_counts = (
            np.array(
                [
                    [
                        np.bincount(rule_votes, class_counts, 3)
                        for class_counts in soft_counts
                    ]
                    for rule_votes in votes.T
                ]
            )
            + prior_strength * _VOTE_PRIOR
        )
        class_totals = soft_counts.sum(axis=1) + prior_strength
        prev_model = model
        model = LabelModel(
            rules,
            float(class_totals[1] / class_totals.sum()),
            vote_counts / class_totals[:, None],
        )
        if np.abs(model.chances - prev_model.chances).max() < tolerance:
            break
    return model


def _compute_signals(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    signals = docs.select(
        passthrough_col, text_signals(sanitize_text()).alias("signals")
    )
    return signals.select(signals.columns[0], "signals.*")


def _apply_label_model(
    signals: DataFrame, model: LabelModel, threshold: float
) -> DataFrame:
    scored = signals.withColumns(
        {"quality": model.posterior(), "base_failed": F.expr(BASE_FAILURE_CONDITION)}
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
    )

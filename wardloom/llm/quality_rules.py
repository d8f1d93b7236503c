"""Score document quality by weighted rule voting, with rule accuracies estimated without labels.

Each rule votes good or poor, or abstains. Expectation-maximisation over the corpus estimates each rule's
per-class accuracy (Dawid and Skene, 1979). An unreliable rule can therefore be outvoted, whereas a filter
requiring every rule to pass would drop the document. Texts are scanned once, using only DataFrame
functions. Fitting needs only the count of each vote pattern, of which there are at most 3^rules.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit, when

from wardloom.llm.text_statistics import text_statistics
from wardloom.session import materialize

GOOD, ABSTAIN, POOR = 1, 0, -1

# The priors assume that a rule rarely rejects a good text but often misses a poor one, since it checks
# for only one defect. They carry the weight of a few documents (a pseudo-count).
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_POOR = 0.4
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_WEIGHT = 5
_MAX_ITERATIONS, _TOLERANCE = 200, 1e-9


class Rule(NamedTuple):
    """A pair of SQL predicates over the `text_statistics` columns. The rule abstains if neither is true."""

    name: str
    poor_if: str
    good_if: str

    def vote(self) -> Column:
        """Return the rule's vote: `POOR`, `GOOD` or `ABSTAIN`."""
        return (
            when(expr(self.poor_if), POOR)
            .when(expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    Rule(
        "letters",
        "n_non_letters > 0.15 * word_chars",
        "n_non_letters < 0.08 * word_chars",
    ),
    Rule(
        "real_words",
        "n_letterless_words > 0.2 * n_words",
        "n_letterless_words < 0.05 * n_words",
    ),
    Rule("capitals", "n_capitals > 0.3 * word_chars", "n_capitals < 0.1 * word_chars"),
    Rule(
        "exclamations",
        "n_exclamations > 0.1 * n_words",
        "n_exclamations < 0.02 * n_words",
    ),
    Rule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars > 4 * n_words",
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 0.4 * n_words",
        "n_repeat_words < 0.2 * n_words",
    ),
    Rule(
        "repeated_lines",
        "n_dup_lines > 0.3 * n_lines",
        "n_lines > 2 AND n_dup_lines < 0.1 * n_lines",
    ),
    Rule(
        "vocabulary",
        "n_distinct_words < least(n_words / 3, 3 * sqrt(n_words))",
        "n_distinct_words > 0.5 * n_words",
    ),
    Rule("stop_words", "n_words >= 50 AND n_stop_words < 2", "n_stop_words >= 4"),
    Rule(
        "finished_lines",
        "n_finished_lines < 0.3 * n_lines",
        "n_finished_lines > 0.9 * n_lines",
    ),
)


class LabelModel(NamedTuple):
    """The fraction of good documents and each rule's per-class accuracy."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_poor: tuple[float, ...]

    def evidence(self) -> list[dict[int, float]]:
        """Return, for each rule, the log-likelihood ratio (good versus poor) of each vote."""
        return [
            {
                GOOD: math.log(sensitivity / (1 - specificity)),
                ABSTAIN: 0.0,
                POOR: math.log((1 - sensitivity) / specificity),
            }
            for sensitivity, specificity in zip(
                self.accuracy_on_good, self.accuracy_on_poor, strict=True
            )
        ]

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = lit(_logit(self.good_share))
        for rule_index, weights in enumerate(self.evidence()):
            log_odds += lit([weights[POOR], weights[ABSTAIN], weights[GOOD]])[
                votes[rule_index] - POOR
            ]
        return 1 / (1 + exp(-log_odds))


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, LabelModel]:
    """Return `text_statistics` with `votes`, `quality_probability`, `base_failed` and `kept`, plus the fitted model.

    Texts with fewer than `min_words` words, or more than `max_repeat_percent` of their words in repeated
    phrases, are flagged `base_failed` and never kept. Others are kept if they score at least `min_probability`.

    All rules abstain on null or empty text, which fails the length check. Every row is counted and scored,
    including those with null or duplicate IDs. Other columns are ignored, and empty input produces empty output.
    """
    statistics = materialize(text_statistics(documents, id_column, text_column))
    votes_df = statistics.withColumn("votes", array(*(rule.vote() for rule in rules)))
    pattern_counts = {
        tuple(votes): count
        for votes, count in sorted(votes_df.groupBy("votes").count().collect())
    }
    model = fit_label_model(pattern_counts, len(rules))
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    scored = votes_df.withColumn("quality_probability", model.probability(col("votes")))
    scored = scored.withColumn(
        "base_failed", (col("n_words") < min_words) | too_repetitive
    )
    return (
        scored.withColumn(
            "kept",
            ~col("base_failed") & (col("quality_probability") >= min_probability),
        ),
        model,
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
) -> LabelModel:
    """Fit a label model by expectation-maximisation on the document count of each vote pattern."""
    model = LabelModel(
        _PRIOR_GOOD_SHARE, (_PRIOR_ON_GOOD,) * n_rules, (_PRIOR_ON_POOR,) * n_rules
    )
    for _ in range(_MAX_ITERATIONS):
        evidence, prior_log_odds, good_counts, poor_counts = (
            model.evidence(),
            _logit(model.good_share),
            {},
            {},
        )
        for votes, n_documents in pattern_counts.items():
            log_odds = prior_log_odds + sum(
                weights[vote] for weights, vote in zip(evidence, votes, strict=True)
            )
            good_counts[votes] = n_documents * (1 + math.tanh(log_odds / 2)) / 2
            poor_counts[votes] = n_documents - good_counts[votes]
        previous_share = model.good_share
        model = LabelModel(
            _smoothed_rate(
                sum(good_counts.values()),
                sum(pattern_counts.values()),
                _PRIOR_GOOD_SHARE,
            ),
            tuple(
                _accuracy(good_counts, rule_index, GOOD, _PRIOR_ON_GOOD)
                for rule_index in range(n_rules)
            ),
            tuple(
                _accuracy(poor_counts, rule_index, POOR, _PRIOR_ON_POOR)
                for rule_index in range(n_rules)
            ),
        )
        if abs(model.good_share - previous_share) < _TOLERANCE:
            break
    return model


def _accuracy(
    counts: Mapping[tuple[int, ...], float],
    rule_index: int,
    correct_vote: int,
    prior: float,
) -> float:
    n_correct = sum(
        weight for votes, weight in counts.items() if votes[rule_index] == correct_vote
    )
    n_voted = sum(
        weight for votes, weight in counts.items() if votes[rule_index] != ABSTAIN
    )
    return _smoothed_rate(n_correct, n_voted, prior)


def _smoothed_rate(count: float, total: float, prior: float) -> float:
    return (count + _PRIOR_WEIGHT * prior) / (total + _PRIOR_WEIGHT)


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))

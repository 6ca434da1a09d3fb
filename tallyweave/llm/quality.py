"""Quality filtering by weak supervision, using only column expressions.

Each rule votes for a document, against it, or abstains. No labels are needed: each rule's accuracy
is estimated from the agreement between rules over the whole corpus, by expectation-maximisation
(Dawid and Skene, 1979). A document is scored by its posterior probability of being good, so one
unreliable rule cannot reject it.

Metrics are computed once per text. Fitting needs only the document count per vote pattern, and
there are at most ``3 ** len(rules)`` patterns.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.errors import SettingError
from tallyweave.llm.expressions import (
    let,
    temp_column_name,
    text_digest,
    text_or_empty,
    with_fields,
)
from tallyweave.operators.joins import lookup_join
from tallyweave.scratch import materialize

AGAINST, ABSTAIN, FOR = VOTES = (-1, 0, 1)
MAX_RULES = 12
REPEAT_WINDOW = 5
BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

_WORD = r"[^\x20\x09-\x0D]+"
# Priors that smooth the estimates on a small corpus and prevent label switching: the pseudo-count
# of documents per class, and the rates at which a rule votes against good and bad documents.
_PRIOR_DOCUMENTS = 20
_PRIOR_REJECT_RATES = (0.01, 0.3)


@dataclass(frozen=True)
class Rule:
    """Two SQL predicates on the ``add_quality_metrics`` columns; abstains if neither holds."""

    name: str
    against: str
    in_favour: str = "false"

    def vote(self) -> Column:
        """Return a column that evaluates to ``AGAINST``, ``FOR`` or ``ABSTAIN``."""
        vote_expr = F.when(F.expr(self.against), AGAINST).when(
            F.expr(self.in_favour), FOR
        )
        return vote_expr.otherwise(ABSTAIN)


RULES = (
    Rule("symbols", "n_symbols > 0.2 * n_words", "n_symbols < 0.02 * n_words"),
    Rule("letters", "n_letters < 0.7 * word_chars", "n_letters > 0.9 * word_chars"),
    Rule(
        "plain_words", "n_odd_endings > 0.3 * n_words", "n_odd_endings < 0.1 * n_words"
    ),
    Rule("capitals", "n_capitals > 0.5 * n_letters", "n_capitals < 0.15 * n_letters"),
    Rule("exclamations", "n_exclamations > 0.25 * n_words"),
    Rule(
        "sentences",
        "n_words >= 30 AND n_words > 150 * n_stops",
        "n_words BETWEEN 3 * n_stops AND 50 * n_stops AND n_stops > 0",
    ),
    Rule("word_length", "word_chars NOT BETWEEN 2.5 * n_words AND 14 * n_words"),
    Rule(
        "variety",
        "n_distinct_words < least(0.35 * n_words, 2.5 * sqrt(n_words))",
        "n_distinct_words > least(0.6 * n_words, 6 * sqrt(n_words))",
    ),
    Rule("stutter", "n_stutters > 0.25 * n_words"),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 0.2 * n_words",
        "n_repeat_words < 0.05 * n_words",
    ),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
)


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the count columns used by the rules. Words are delimited by ASCII whitespace."""

    def compute_metrics(parsed: Column) -> Column:
        words = parsed["words"]
        lines = parsed["lines"]
        residual = parsed["marks"]
        word_chars = parsed["word_chars"]
        adjacent_duplicates = F.filter(
            words, lambda word, i: word == F.get(words, i + 1)
        )
        metrics = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": _count_characters(residual, "#*$%&|<>"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_stutters": F.size(adjacent_duplicates),
            "n_letters": word_chars
            - F.length(residual)
            + _count_characters(residual, r"\p{L}"),
            "n_capitals": _count_characters(residual, r"\p{Lu}"),
            "n_exclamations": _count_characters(residual, "!"),
            "n_stops": _count_characters(residual, ".?。"),
            "n_odd_endings": parsed["odd_endings"],
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    def parse_text(words: Column) -> Column:
        trailing_symbol_pattern = r"""[!#$%&*+/<=>@\\^_|~](?=[\x20\x09-\x0D]|\z)"""
        return F.struct(
            F.transform(words, lambda word: F.xxhash64(word)).alias("words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD)).alias(
                "lines"
            ),
            # Stripping lowercase letters removes most prose, which makes the other counts cheap.
            F.regexp_replace(text, r"[a-z\x20\x09-\x0D\p{Ll}\p{M}]+", "").alias(
                "marks"
            ),
            F.regexp_count(text, F.lit(trailing_symbol_pattern)).alias("odd_endings"),
        )

    text = text_or_empty()
    return with_fields(
        docs,
        let(
            let(F.regexp_extract_all(text, F.lit(_WORD), 0), parse_text),
            compute_metrics,
        ),
    )


def _count_characters(text: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, comparing n-grams by 64-bit hash."""

    def hash_ngram(start: Column) -> Column:
        return F.xxhash64(
            *(F.get(words, start + offset) for offset in range(REPEAT_WINDOW))
        )

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_hash = F.get(sorted_entries, i - 1)["hash"]
            next_hash = F.get(sorted_entries, i + 1)["hash"]
            return (entry["hash"] == prev_hash) | (entry["hash"] == next_hash)

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    def count_repeated(hashes: Column) -> Column:
        entries = F.transform(
            hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        n_repeated = let(
            let(F.sort_array(entries), find_duplicate_starts), count_covered_words
        )
        return F.when(all_distinct, 0).otherwise(n_repeated)

    ngram_hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), hash_ngram
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, let(ngram_hashes, count_repeated)
    ).otherwise(0)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's class-conditional vote probabilities."""

    rules: Sequence[Rule]
    good_share: float
    if_good: Sequence[dict[int, float]]
    if_bad: Sequence[dict[int, float]]

    def accuracies(self) -> dict[str, float]:
        """Return each rule's probability of being correct when it does not abstain."""
        accuracy_by_rule = {}
        for rule, good, bad in zip(self.rules, self.if_good, self.if_bad):
            p_correct = (
                self.good_share * good[FOR] + (1 - self.good_share) * bad[AGAINST]
            )
            p_incorrect = (
                self.good_share * good[AGAINST] + (1 - self.good_share) * bad[FOR]
            )
            accuracy_by_rule[rule.name] = p_correct / (p_correct + p_incorrect)
        return accuracy_by_rule

    def posterior(self, votes: Sequence[int]) -> float:
        """Return the probability that a document is good given its votes."""
        p_good = self.good_share * math.prod(
            probs[v] for probs, v in zip(self.if_good, votes)
        )
        p_bad = (1 - self.good_share) * math.prod(
            probs[v] for probs, v in zip(self.if_bad, votes)
        )
        return p_good / (p_good + p_bad)

    def probability(self) -> Column:
        """Return ``posterior`` as an expression over the ``add_quality_metrics`` columns."""
        log_odds = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for rule, good, bad in zip(self.rules, self.if_good, self.if_bad):
            weights = F.lit([math.log(good[vote] / bad[vote]) for vote in VOTES])
            log_odds += F.get(weights, rule.vote() - AGAINST)
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(
    metrics_df: DataFrame, rules: Sequence[Rule] = RULES, max_iterations: int = 200
) -> LabelModel:
    """Estimate the rules' reliability from their votes on all documents in ``metrics_df``."""
    if len(rules) > MAX_RULES:
        raise SettingError(
            f"at most {MAX_RULES} rules can vote; their combinations are collected"
        )
    patterns_df = metrics_df.groupBy(F.array(*(rule.vote() for rule in rules))).count()
    pattern_counts = sorted(
        (tuple(votes), count) for votes, count in patterns_df.collect()
    )
    prior = model = _build_prior(rules, pattern_counts)
    posteriors = [model.posterior(votes) for votes, _ in pattern_counts]
    for _ in range(max_iterations):
        model = _maximisation_step(prior, pattern_counts, posteriors)
        previous, posteriors = posteriors, [
            model.posterior(votes) for votes, _ in pattern_counts
        ]
        if all(abs(old - new) < 1e-9 for old, new in zip(previous, posteriors)):
            break
    return model


def _estimate_vote_probabilities(
    pattern_counts: list[tuple], weights: list[float], prior: Sequence[dict]
) -> list[dict]:
    total = sum(weights) + _PRIOR_DOCUMENTS
    vote_probs = [
        {vote: _PRIOR_DOCUMENTS * probs[vote] / total for vote in VOTES}
        for probs in prior
    ]
    for (votes, _), weight in zip(pattern_counts, weights):
        for rule_probs, vote in zip(vote_probs, votes):
            rule_probs[vote] += weight / total
    return vote_probs


def _build_prior(rules: Sequence[Rule], pattern_counts: list[tuple]) -> LabelModel:
    """Build a prior in which only ``AGAINST`` votes discriminate; bad texts pass most rules too."""
    uniform = [dict.fromkeys(VOTES, 1 / 3)] * len(rules)
    marginals = _estimate_vote_probabilities(
        pattern_counts, [count for _, count in pattern_counts], uniform
    )
    accept_rates = [probs[FOR] / (probs[FOR] + probs[ABSTAIN]) for probs in marginals]
    if_good, if_bad = (
        [
            {AGAINST: rate, ABSTAIN: (1 - rate) * (1 - p), FOR: (1 - rate) * p}
            for p in accept_rates
        ]
        for rate in _PRIOR_REJECT_RATES
    )
    return LabelModel(rules, 0.5, if_good, if_bad)


def _maximisation_step(
    prior: LabelModel, pattern_counts: list[tuple], posteriors: list[float]
) -> LabelModel:
    good_counts = [
        count * p_good for (_, count), p_good in zip(pattern_counts, posteriors)
    ]
    bad_counts = [
        count * (1 - p_good) for (_, count), p_good in zip(pattern_counts, posteriors)
    ]
    return LabelModel(
        prior.rules,
        (sum(good_counts) + _PRIOR_DOCUMENTS)
        / (sum(good_counts) + sum(bad_counts) + 2 * _PRIOR_DOCUMENTS),
        _estimate_vote_probabilities(pattern_counts, good_counts, prior.if_good),
        _estimate_vote_probabilities(pattern_counts, bad_counts, prior.if_bad),
    )


def assess_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Replace ``text`` with its quality metrics, ``base_failed``, ``quality`` and ``kept``.

    ``quality`` is the posterior probability of being good. A row is kept if that reaches
    ``threshold``, unless it has fewer than 10 words or over 20% of them are in repeated phrases.

    A null text is treated as empty and is not kept. Other columns pass through, except that those
    sharing a name with an output column are overwritten. Duplicate rows are each counted and get
    the same result. Empty input gives empty output.
    """
    metrics_df = materialize(add_quality_metrics(docs).drop("text"))
    quality = fit_label_model(metrics_df, rules).probability()
    failed = F.expr(BASE_FAILED)
    return metrics_df.withColumns(
        {
            "base_failed": failed,
            "quality": quality,
            "kept": ~failed & (quality >= threshold),
        }
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``assess_quality`` keeps, with their columns unchanged."""
    digest_col = temp_column_name()
    keyed_df = docs.withColumn(digest_col, text_digest())
    rejected_df = assess_quality(
        keyed_df.select(digest_col, "text"), rules, threshold
    ).filter("NOT kept")
    accepted_df = lookup_join(
        keyed_df, rejected_df.select(digest_col).distinct(), [digest_col], "left_anti"
    )
    return accepted_df.drop(digest_col)

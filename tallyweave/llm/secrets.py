"""Detect and redact credentials using only column expressions, without a shuffle.

Regexes match assignments to sensitive names, cloud access keys and long hexadecimal strings.
Any other long token is scored by two character-level Markov chains, one trained on random strings
and one on ordinary identifiers, and is reported if the log-likelihood ratio favours the former.
"""

import math
import operator
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.expressions import nested_literal, let, prefix_scan, text_or_empty

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_VALUE_LENGTH = 6
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEXADECIMAL = "[0-9a-f]{24,}"
CANDIDATE = "[A-Za-z0-9+/_-]{16,}={0,2}"
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

# State 0 represents both the start of a string and any character outside the alphabet.
_ALPHABET = "\0" + string.ascii_letters + string.digits + "+/_-="
_STATES = [max(_ALPHABET.find(chr(code)), 0) for code in range(128)]
_SMOOTHING = 2.0
_SPANS_TYPE = "array<struct<start: int, rank: int, end: int, match: string>>"


def _transition_ids(token: Column) -> Column:
    """Return the id of the (previous state, current state) transition for each character."""
    state_lookup = nested_literal(_STATES, "array<int>")
    states = F.transform(
        F.split(token, ""), lambda c: F.zeroifnull(F.get(state_lookup, F.ascii(c)))
    )
    return let(
        states,
        lambda state_ids: F.transform(
            state_ids,
            lambda state, i: F.zeroifnull(F.get(state_ids, i - 1)) * len(_ALPHABET)
            + state,
        ),
    )


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log-likelihood ratios, with total and per-character score thresholds."""

    ratios: list[float]
    least_total: float = 12.0
    least_mean: float = 0.5

    def log_ratio(self, token: Column) -> Column:
        """Return ln P(token | random) - ln P(token | identifier)."""
        ratios = nested_literal(self.ratios, "array<double>")
        return F.aggregate(
            _transition_ids(token), F.lit(0.0), lambda acc, i: acc + F.get(ratios, i)
        )

    def is_random(self, token: Column) -> Column:
        """Return whether the token's score meets both thresholds."""
        threshold = F.greatest(
            F.lit(self.least_total), self.least_mean * F.length(token)
        )
        return self.log_ratio(token) >= threshold


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains on all (sample, is_random) rows, skipping rows with a null.

    Only character bigram counts are collected to the driver. A model trained on no samples
    classifies nothing as random.
    """
    labelled_df = samples.filter("sample <> '' AND is_random IS NOT NULL")
    transitions_df = labelled_df.select(
        "is_random", F.explode_outer(_transition_ids(F.col("sample"))).alias("step")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, transition_id, count in (
        transitions_df.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][divmod(transition_id, len(_ALPHABET))] = count
    probabilities = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
    )
    return RandomnessModel(
        [
            round(math.log(p_random / p_identifier), 4)
            for p_random, p_identifier in probabilities
        ]
    )


def _transition_probabilities(bigram_counts: Counter) -> list[float]:
    """Return transition probabilities, with each row smoothed towards the unigram distribution."""
    states = range(len(_ALPHABET))
    row_totals = [sum(bigram_counts[a, b] for b in states) for a in states]
    total = bigram_counts.total() + len(states)
    prior = [(sum(bigram_counts[a, b] for a in states) + 1) / total for b in states]
    return [
        (bigram_counts[a, b] + _SMOOTHING * prior[b])
        / (row_totals[a] + _SMOOTHING)
        * 0.99
        + prior[b] * 0.01
        for a in states
        for b in states
    ]


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """Return spans for the leftmost non-overlapping regex matches.

    Offsets are computed as a cumulative sum of match and gap lengths.
    """

    def build_span(match: Column, end: Column) -> Column:
        return F.struct(end - F.length(match), F.lit(KINDS.index(kind)), end, match)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(
            matches, prefix_scan(lengths, operator.add), build_span
        ).cast(_SPANS_TYPE)
        return F.when(F.size(matches) > 0, spans).otherwise(F.array().cast(_SPANS_TYPE))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _running_max_end(spans: Column) -> Column:
    return prefix_scan(spans["end"], F.greatest)


def secret_spans(text: Column, model: RandomnessModel) -> Column:
    """Return an array of (kind, start, end) spans, sorted by start and then by ``KINDS`` order.

    Offsets are in code points. Spans may overlap, but a random token contained in a pattern match
    is omitted.
    """
    assignment_spans = F.filter(
        _matches(text, ASSIGNMENT, "assign"),
        lambda span: F.length(F.regexp_extract(span["match"], ASSIGNMENT, 2))
        >= MIN_VALUE_LENGTH,
    )
    random_spans = F.filter(
        _matches(text, CANDIDATE, "random"), lambda s: model.is_random(s["match"])
    )
    all_spans = F.concat(
        assignment_spans,
        _matches(text, ACCESS_KEY, "access"),
        _matches(text, HEXADECIMAL, "hex"),
        random_spans,
    )

    def drop_redundant_spans(spans: Column) -> Column:
        def should_keep(max_ends: Column, span: Column, i: Column) -> Column:
            is_pattern = span["rank"] < len(PATTERN_KINDS)
            return is_pattern | (i == 0) | (span["end"] > F.get(max_ends, i - 1))

        return let(
            _running_max_end(spans),
            lambda max_ends: F.filter(spans, lambda s, i: should_keep(max_ends, s, i)),
        )

    def label_span(span: Column) -> Column:
        kind = F.get(F.lit(list(KINDS)), span["rank"])
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return F.transform(let(F.sort_array(all_spans), drop_redundant_spans), label_span)


def find_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """Add or replace a ``secrets`` column with the ``secret_spans`` of each full ``text``.

    Null and empty texts yield no spans. Rows are processed independently, so duplicate rows, nulls
    in other columns and empty tables pass through.
    """
    return docs.withColumn(
        "secrets", secret_spans(F.make_valid_utf8(text_or_empty()), model)
    )


def redact_secrets(
    docs: DataFrame, model: RandomnessModel, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each contiguous run of secrets in ``text`` with ``mask``.

    Nulls and all other text are left unchanged.
    """
    text = F.make_valid_utf8(text_or_empty())

    def mask_spans(spans: Column, max_ends: Column, utf32: Column) -> Column:
        def mask_with_next_gap(end: Column, i: Column) -> Column:
            next_start = F.coalesce(
                F.get(spans, i + 1)["start"], F.shiftright(F.length(utf32), 2)
            )
            gap = F.substring(utf32, 4 * end + 1, 4 * (next_start - end))
            # Prepend the mask before decoding so a leading U+FEFF is not stripped as a BOM.
            mask_and_gap = F.decode(
                F.concat(F.encode(F.lit(mask), "UTF-32"), gap), "UTF-32"
            )
            return F.when((next_start > end) | (i == F.size(spans) - 1), mask_and_gap)

        prefix = F.substring(text, F.lit(1), spans[0]["start"])
        return F.concat(
            prefix, F.array_join(F.transform(max_ends, mask_with_next_gap), "")
        )

    def redact(spans: Column) -> Column:
        # UTF-32 is fixed-width, so slicing does not require a scan from the start of the text.
        redacted = let(
            F.encode(text, "UTF-32"),
            lambda utf32: mask_spans(spans, _running_max_end(spans), utf32),
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(F.col("text"))

    return docs.withColumn("text", let(secret_spans(text, model), redact))

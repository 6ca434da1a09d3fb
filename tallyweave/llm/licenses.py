"""Detect licence notices with a paragraph classifier, using column expressions and no shuffle.

A multinomial logistic regression over word unigrams and bigrams classifies a paragraph as a known
licence family, an unknown licence or ordinary text. Its probabilities are calibrated on held-out
paragraphs, and a notice whose family scores below the calibrated threshold is ``unknown``.
A prediction is confirmed if the paragraph contains most of one of that family's templates.
The classifier predicts one family, but a paragraph may state several, so each notice is also
compared with the templates of all families, and any match is reported regardless of probability.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.expressions import (
    nested_literal,
    create_local_df,
    let,
    make_lookup,
    stable_sample,
    text_or_empty,
    with_fields,
)
from tallyweave.llm.license_texts import (
    BOILERPLATE_PHRASES,
    NO_LICENSE,
    TEMPLATES,
    UNKNOWN,
)
from tallyweave.llm.optimise import minimise

TRAINING_PARAGRAPHS = 20_000
MIN_TEMPLATE_SIMILARITY = 0.75

# A blank line, or a line break after the end of a sentence; other breaks are just line wrapping.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)\s*"
_WORD = r"[a-z0-9\p{L}]+"
# N-grams made up entirely of stop words carry no signal and are not used as features.
_STOP_WORDS = frozenset(
    "a an and are as at be by for from in is it of on or that the this to was with".split()
)
# Names from different families share up to this many bigrams, as in "License, Version 2.0".
_SHARED_BIGRAMS = 3
_NOTICE_TYPE = (
    "struct<paragraph: int, family: string, probability: double, similarity: double>"
)


def _words(paragraph: Column) -> Column:
    return F.regexp_extract_all(F.lower(paragraph), F.lit(_WORD), 0)


def _bigrams(words: Column) -> Column:
    pairs = F.transform(
        words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
    )
    return F.filter(pairs, lambda pair: pair.isNotNull())


def _ngrams(words: Column) -> Column:
    return F.array_union(words, _bigrams(words))


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated weights per n-gram and class, and the bigrams of each class's templates.

    The first class is ``NO_LICENSE``. A bigram has a weight only if one of its words has one too.
    ``statements`` are the ``templates`` excluding ``BOILERPLATE_PHRASES``.
    """

    classes: list[str]
    bias: list[float]
    weights: dict[str, list[float]]
    threshold: float
    templates: list[list[list[str]]]
    statements: list[list[list[str]]]

    def notices(
        self, text: Column, min_similarity: float = MIN_TEMPLATE_SIMILARITY
    ) -> Column:
        """Return an array of ``_NOTICE_TYPE`` for paragraphs with a licence probability above 0.5.

        ``similarity`` is the highest fraction of a template's bigrams found in the paragraph.
        A paragraph yields a notice for its predicted family, then one for each other matching
        family. A family matches if the paragraph contains all of a statement's bigrams, or at least
        ``min_similarity`` of them and more than ``_SHARED_BIGRAMS``. The ``probability`` mass of a
        paragraph is split across its families.
        """
        lookup_weights = make_lookup(self.weights, "array<double>")
        has_weight = make_lookup(
            {gram: True for gram in self.weights if " " not in gram}, "boolean"
        )
        templates, statements = (
            nested_literal(bigrams_by_class, "array<array<array<string>>>")
            for bigrams_by_class in (self.templates, self.statements)
        )
        in_template = make_lookup(
            {g: True for f in self.templates for t in f for g in t}, "boolean"
        )

        def predict_probs(ngrams: Column) -> Column:
            feature_weights = F.filter(
                F.transform(ngrams, lambda gram: lookup_weights(gram)), F.isnotnull
            )
            logits = F.aggregate(
                feature_weights,
                nested_literal(self.bias, "array<double>"),
                lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b),
            )
            return let(logits, _softmax)

        def detect_notices(
            paragraph_index: Column, bigrams: Column, probs: Column
        ) -> Column:
            def count_overlap(template: Column) -> Column:
                return F.size(F.array_intersect(template, bigrams))

            def is_match(statement: Column) -> Column:
                min_overlap = F.least(F.size(statement), F.lit(_SHARED_BIGRAMS + 1))
                return count_overlap(statement) >= F.greatest(
                    min_overlap, F.size(statement) * min_similarity
                )

            def build_notice(class_id: Column, prob: Column) -> Column:
                similarities = F.transform(
                    F.get(templates, class_id), lambda t: count_overlap(t) / F.size(t)
                )
                family = F.get(nested_literal(self.classes, "array<string>"), class_id)
                similarity = F.coalesce(F.array_max(similarities), F.lit(0.0))
                return F.struct(paragraph_index, family, prob, similarity).cast(
                    _NOTICE_TYPE
                )

            def build_notice_array(matched_ids: Column) -> Column:
                license_probs = F.slice(probs, 2, len(self.classes))
                top_prob = F.array_max(license_probs)
                top_id = F.array_position(license_probs, top_prob).cast("int")
                is_confident = (top_prob >= self.threshold) | F.array_contains(
                    matched_ids, top_id
                )
                predicted_id = F.when(is_confident, top_id).otherwise(
                    self.classes.index(UNKNOWN)
                )
                other_notices = F.transform(
                    F.array_remove(matched_ids, predicted_id),
                    lambda i: build_notice(i, F.get(probs, i)),
                )
                return F.concat(
                    F.array(build_notice(predicted_id, top_prob)), other_notices
                )

            family_ids = F.sequence(F.lit(1), F.lit(len(self.classes) - 1))
            matched_ids = F.filter(
                family_ids, lambda i: F.exists(F.get(statements, i), is_match)
            )
            return let(matched_ids, build_notice_array)

        def classify_paragraph(paragraph: Column, paragraph_index: Column) -> Column:
            def classify_ngrams(ngrams: Column) -> Column:
                def detect_if_licensed(probs: Column) -> Column:
                    bigrams = F.filter(ngrams, lambda gram: in_template(gram))
                    detected = let(
                        bigrams,
                        lambda grams: detect_notices(paragraph_index, grams, probs),
                    )
                    return F.when(probs[0] < 0.5, detected)

                return let(predict_probs(ngrams), detect_if_licensed)

            # A paragraph with no weighted word has no features, so it cannot be a licence notice.
            return let(
                _words(paragraph),
                lambda words: F.when(
                    F.exists(words, lambda word: has_weight(word)),
                    let(_ngrams(words), classify_ngrams),
                ),
            )

        notices_by_paragraph = F.transform(
            F.split(text, _PARAGRAPH_BREAK), classify_paragraph
        )
        return F.flatten(F.filter(notices_by_paragraph, F.isnotnull))


def _softmax(logits: Column) -> Column:
    def normalise(exp_logits: Column) -> Column:
        total = F.aggregate(exp_logits, F.lit(0.0), lambda acc, x: acc + x)
        return let(
            total,
            lambda denominator: F.transform(exp_logits, lambda x: x / denominator),
        )

    exp_logits = let(
        F.array_max(logits),
        lambda max_logit: F.transform(logits, lambda x: F.exp(x - max_logit)),
    )
    return let(exp_logits, normalise)


class _Examples:
    """Labelled paragraphs as a sparse feature matrix; the last feature is the constant bias term."""

    def __init__(self, rows: Sequence, features: Mapping[str, int], classes: list[str]):
        bias_id = len(features)
        feature_ids = [
            [features[g] for g in row.ngrams if g in features] + [bias_id]
            for row in rows
        ]
        self.rows = np.repeat(np.arange(len(rows)), [len(ids) for ids in feature_ids])
        self.features = np.array(
            [feature_id for ids in feature_ids for feature_id in ids], int
        )
        self.truth = np.eye(len(classes))[[classes.index(row.family) for row in rows]].T

    def log_chances(self, weights: np.ndarray) -> np.ndarray:
        n_examples = self.truth.shape[1]
        logits = np.array(
            [np.bincount(self.rows, w[self.features], n_examples) for w in weights],
            float,
        )
        logits -= logits.max(axis=0)
        return logits - np.log(np.exp(logits).sum(axis=0))

    def loss(self, flat_weights: np.ndarray) -> tuple[float, np.ndarray]:
        weights = flat_weights.reshape(len(self.truth), -1)
        log_probs = self.log_chances(weights)
        errors = np.exp(log_probs) - self.truth
        gradient = [
            np.bincount(self.features, e[self.rows], weights.shape[1]) for e in errors
        ]
        return -(log_probs * self.truth).sum(), np.concatenate(gradient)

    def threshold(self, weights: np.ndarray, precision: float) -> float:
        """Return the lowest probability threshold at which predictions reach ``precision``."""
        probs = np.exp(self.log_chances(weights))[1:]
        order = np.argsort(-probs.max(axis=0))
        confidences = probs.max(axis=0)[order]
        is_correct = self.truth[1:][probs.argmax(axis=0)[order], order]
        cum_errors = np.cumsum(1 - is_correct[confidences >= 0.5])
        valid_cutoffs = np.flatnonzero(
            cum_errors <= (1 - precision) * np.arange(1, len(cum_errors) + 1)
        )
        n_accepted = valid_cutoffs.max(initial=-1) + 1
        return (
            0.5
            if n_accepted == len(cum_errors)
            else float(np.nextafter(confidences[n_accepted], 2))
        )


def train_license_model(
    labelled: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    max_paragraphs: int = TRAINING_PARAGRAPHS,
    precision: float = 0.995,
) -> LicenseModel:
    """Fit the classifier to at most ``max_paragraphs`` distinct rows of (paragraph, family).

    Ordinary text is labelled ``NO_LICENSE``, and licences of other families ``UNKNOWN``; rows with
    nulls are dropped. The features are the n-grams that occur in at least three notices. 20% of the
    rows are held out to tune the temperature and the threshold that reaches ``precision``.
    """
    sample = stable_sample(
        labelled.select("paragraph", "family").dropna(), max_paragraphs
    )
    ngrams = let(_words(F.col("paragraph")), _ngrams)
    rows = sample.select(ngrams.alias("ngrams"), "family").collect()
    train_rows = [row for i, row in enumerate(rows) if i % 5 != 4]
    classes = [
        NO_LICENSE,
        UNKNOWN,
        *sorted({row.family for row in rows} - {NO_LICENSE, UNKNOWN}),
    ]
    ngram_counts = Counter(
        gram for row in train_rows if row.family != NO_LICENSE for gram in row.ngrams
    )
    vocabulary = (
        g
        for g, n in ngram_counts.items()
        if n >= 3 and not _STOP_WORDS.issuperset(g.split())
    )
    features = {gram: i for i, gram in enumerate(sorted(vocabulary))}

    training, held_out = (
        _Examples(split, features, classes) for split in (train_rows, rows[4::5])
    )
    weights = minimise(training.loss, len(classes) * (len(features) + 1), ridge=0.1)
    temperatures = [1.0, *np.geomspace(0.5, 4, 16)]
    weights /= min(
        temperatures, key=lambda temperature: held_out.loss(weights / temperature)[0]
    )
    weights = weights.reshape(len(classes), -1)
    *feature_weights, bias = weights.T.round(3).tolist()

    template_rows = [
        {"family": family, "text": t}
        for family, texts in templates.items()
        for t in texts
    ]
    templates_df = create_local_df(
        labelled.sparkSession, template_rows, "family string, text string"
    )
    bigrams = F.array_distinct(let(_words(F.col("text")), _bigrams))
    parsed = templates_df.select("family", "text", bigrams.alias("grams")).collect()
    templates_by_class = [
        [row for row in parsed if row.family == name and row.grams] for name in classes
    ]
    return LicenseModel(
        classes,
        bias,
        dict(zip(features, feature_weights)),
        held_out.threshold(weights, precision),
        [[row.grams for row in class_rows] for class_rows in templates_by_class],
        [
            [row.grams for row in class_rows if row.text not in BOILERPLATE_PHRASES]
            for class_rows in templates_by_class
        ],
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_similarity: float = MIN_TEMPLATE_SIMILARITY,
) -> DataFrame:
    """Scan each ``text`` in full and add or replace the ``notices`` and ``licenses`` columns.

    ``licenses`` holds the sorted, distinct families of the notices whose template similarity is at
    least ``min_similarity``. Both arrays are empty for null and empty texts. Rows are processed
    independently, so duplicate rows, nulls in other columns and empty tables pass through.
    """

    def build_result(notices: Column) -> Column:
        confirmed = F.filter(
            notices, lambda notice: notice["similarity"] >= min_similarity
        )
        licenses = F.sort_array(F.array_distinct(confirmed["family"]))
        return F.struct(notices.alias("notices"), licenses.alias("licenses"))

    return with_fields(
        docs, let(model.notices(text_or_empty(), min_similarity), build_result)
    )

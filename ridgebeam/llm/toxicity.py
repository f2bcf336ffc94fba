"""Detect toxic passages as maximal-scoring segments.

Each word is scored by the log-odds of its rate in toxic versus clean documents, with a Dirichlet prior
(Monroe, Colaresi and Quinn 2008). Out-of-lexicon words score slightly below zero, so only segments with
toxic words have a positive sum. A linear scan finds all maximal segments (Ruzzo and Tompa 1999). In clean
text their scores follow an extreme-value distribution (Karlin and Altschul 1990), which gives each an
E-value for the document's length. The total surprisal of the significant ones is mapped to a probability.
"""

from dataclasses import dataclass, field, replace
from math import exp, log
from typing import NamedTuple
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    count_if,
    every,
    explode,
    inline_outer,
    lit,
    pmod,
    size,
    struct,
    transform,
    try_divide,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ridgebeam.llm.batches import to_list_array, map_texts
from ridgebeam.llm.examples import sample_examples, sigmoid
from ridgebeam.llm.words import WordHasher, Words, mix64
from ridgebeam.sources.folders import materialize

_PASSAGE_SCHEMA = "struct<start: long, end: long, log_odds: double, e_value: double>"
_ASSESSMENT_SCHEMA = f"struct<score: double, passages: array<{_PASSAGE_SCHEMA}>>"
# One in N examples is held out from a preliminary lexicon, so that calibration uses unseen text.
_CALIBRATION_SHARE = 4
# Calibration priors: one chance segment per N clean words, and the logistic intercept and slope.
_PRIOR_WORDS = 10_000
_PRIOR_COEFFICIENTS = (-5.0, 3.0)


@dataclass(frozen=True)
class ToxicityTrainingSettings:
    """Training hyperparameters. ``max_examples`` and ``max_lexicon`` bound the data collected to the driver."""

    max_examples: int = 12_000
    max_lexicon: int = 100_000
    # Per-token pseudo-counts of the Dirichlet prior, split between the classes in proportion to their sizes.
    prior_count: float = 1.0
    # A token enters the lexicon only if both its log-odds and its log-likelihood ratio against chance
    # reach these thresholds. All other tokens are pooled and share one default score.
    min_log_odds: float = 2.5
    min_log_likelihood: float = 10.0
    # Significance threshold on the expected number of segments scoring as high in clean text of the same length.
    max_e_value: float = 0.05


class Segment(NamedTuple):
    """The word range ``first`` to ``last`` (inclusive), with the cumulative score before and after it."""

    first: int
    last: int
    before: float
    after: float

    @property
    def score(self) -> float:
        return self.after - self.before


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal-scoring segments in text order: the best one and, recursively, the best on either side.

    If nested segments tie, the shorter one is returned.
    """
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    segments: list[Segment] = []
    # Each segment points to the nearest earlier one with a lower starting sum. This keeps the scan linear.
    back_pointers: list[int] = []
    for pos in np.flatnonzero(scores > 0).tolist():
        current = Segment(pos, pos, prefix_sums.item(pos), prefix_sums.item(pos + 1))
        prev_idx = len(segments) - 1
        while prev_idx >= 0:
            prev = segments[prev_idx]
            if prev.before >= current.before:
                prev_idx = back_pointers[prev_idx]
            elif prev.after < current.after:
                current = Segment(prev.first, pos, prev.before, current.after)
                merge_idx = prev_idx
                prev_idx = back_pointers[prev_idx]
                del segments[merge_idx:], back_pointers[merge_idx:]
            else:
                break
        segments.append(current)
        back_pointers.append(prev_idx)
    return segments


def _get_word_hasher() -> WordHasher:
    return WordHasher(
        lambda char: char.lower()[0] if category(char)[0] in "LMN" else ""
    )


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A lexicon of word scores, and the calibration that maps segment scores to a probability."""

    # Sorted word and stem hashes, their log-odds, and the default log-odds for out-of-lexicon words.
    tokens: np.ndarray
    log_odds: np.ndarray
    ordinary: float
    # In n clean words, the expected number of segments scoring at least s is rate * n * exp(-decay * s).
    rate: float = 1 / _PRIOR_WORDS
    decay: float = 1.0
    max_e_value: float = ToxicityTrainingSettings.max_e_value
    # Intercept and slope of the document's log-odds as a function of log(1 + total surprisal).
    curve: tuple[float, float] = _PRIOR_COEFFICIENTS
    hasher: WordHasher = field(default_factory=_get_word_hasher)

    def assess(self, text: Column | str) -> Column:
        """Return a struct of the text's overall ``score``, from 0 to 1, and all its significant ``passages``.

        A passage is the character range ``text[start:end]``, with its ``log_odds`` and ``e_value``. Texts
        with no significant passage, including null and empty ones, get the minimum score.
        """

        def assess_texts(texts: list[str]) -> pa.Array:
            words = self.hasher(texts)
            scores = self.word_scores(words)
            return pa.array(
                (self._assess(words, scores, span) for span in words.by_text),
                arrow_type,
            )

        arrow_type = to_arrow_type(DataType.fromDDL(_ASSESSMENT_SCHEMA))
        return map_texts(text, assess_texts, _ASSESSMENT_SCHEMA)

    def word_scores(self, words: Words) -> np.ndarray:
        """Look up each word's log-odds, falling back to its stem and then to the default score."""
        scores = np.full(len(words.hashes), self.ordinary)
        for hashes in (words.stems, words.hashes) if len(self.tokens) else ():
            indices = np.searchsorted(self.tokens[:-1], hashes)
            in_lexicon = self.tokens[indices] == hashes
            scores[in_lexicon] = self.log_odds[indices[in_lexicon]]
        return scores

    def surprise(self, score: float, n_words: int) -> float:
        """Return a segment's surprisal (negative log E-value), or 0 if it is not significant."""
        surprisal = self.decay * score - log(self.rate * n_words)
        return surprisal if surprisal >= -log(self.max_e_value) else 0.0

    def _assess(
        self, words: Words, scores: np.ndarray, span: slice
    ) -> tuple[float, list[tuple]]:
        passages, total_surprisal = [], 0.0
        for segment in find_maximal_segments(scores[span]):
            if surprisal := self.surprise(segment.score, span.stop - span.start):
                start = words.starts[span][segment.first]
                end = words.ends[span][segment.last]
                passages.append((start, end, segment.score, exp(-surprisal)))
                total_surprisal += surprisal
        return (
            sigmoid(self.curve[0] + self.curve[1] * log(1 + total_surprisal)),
            passages,
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicityTrainingSettings = ToxicityTrainingSettings(),
) -> ToxicityModel:
    """Fit the model on a bounded sample of the ``docs`` that ``labels`` marks as toxic (1) or clean (0).

    See :func:`sample_examples` for label edge cases. If either class is missing, the model flags nothing.
    """
    sample = sample_examples(docs, labels, settings.max_examples)
    examples = materialize(
        sample.withColumn("spare", pmod(F.hash("doc_id"), lit(_CALIBRATION_SHARE)) == 0)
    )
    counts = materialize(_count_token_contexts(examples))
    preliminary_model = _build_lexicon_model(
        counts.select("token", "without_spare.*"), settings
    )
    calibration = _calibrate(preliminary_model, examples.where("spare"), settings)
    return replace(
        _build_lexicon_model(counts.select("token", "with_spare.*"), settings),
        **calibration,
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``toxicity`` column with the model's assessment of ``text``."""
    return docs.withColumn("toxicity", model.assess("text"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows whose ``text`` scores below ``threshold``, with all columns unchanged.

    Each row is scored on its own text, of any length, so duplicates get the same result and the ID may be null.
    Null and empty texts are kept. Empty input gives empty output.
    """
    return docs.where(model.assess("text")["score"] < threshold)


def _count_token_contexts(examples: DataFrame) -> DataFrame:
    """Count the distinct contexts (previous and next word) of each word or stem, per class.

    Counting contexts rather than occurrences prevents one heavily duplicated or repetitive text
    from skewing the word statistics of its class.
    """
    hasher = _get_word_hasher()

    def extract_contexts(texts: list[str]) -> pa.Array:
        words = hasher(texts)
        columns = {"word": [], "stem": [], "context": []}
        for span in words.by_text:
            differs_from_prev = np.diff(words.hashes[span], prepend=np.uint64(0)) != 0
            padded = np.pad(words.hashes[span][differs_from_prev], 1)
            columns["word"].append(padded[1:-1].view(np.int64))
            columns["stem"].append(words.stems[span][differs_from_prev].view(np.int64))
            columns["context"].append(
                (mix64(padded[:-2]) + padded[2:]).astype(np.int32)
            )
        return pa.StructArray.from_arrays(
            [to_list_array(rows) for rows in columns.values()], columns.keys()
        )

    occurrences = map_texts(
        "text",
        extract_contexts,
        "struct<word: array<long>, stem: array<long>, context: array<int>>",
    )
    by_word = examples.select("label", "spare", occurrences.alias("used")).select(
        "label", "spare", "used.*"
    )
    by_word = by_word.select(
        "label", "spare", inline_outer(arrays_zip("word", "stem", "context"))
    )
    by_token = by_word.select(
        "label", "spare", "context", explode(array("word", "stem")).alias("token")
    ).dropna()
    contexts = by_token.groupBy("token", "context", "label").agg(
        every("spare").alias("only_spare")
    )

    def count_by_class(condition: Column) -> Column:
        is_toxic = col("label") == 1
        return struct(
            count_if(condition & is_toxic).alias("toxic"),
            count_if(condition & ~is_toxic).alias("clean"),
        )

    return contexts.groupBy("token").agg(
        count_by_class(~col("only_spare")).alias("without_spare"),
        count_by_class(lit(True)).alias("with_spare"),
    )


def _build_lexicon_model(
    counts: DataFrame, settings: ToxicityTrainingSettings
) -> ToxicityModel:
    """Build an uncalibrated model from the ``toxic`` and ``clean`` counts of each ``token``."""
    total_toxic, total_clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total_toxic or not total_clean:
        return ToxicityModel(np.array([], np.uint64), np.array([]), 0.0)
    toxic_fraction = total_toxic / (total_toxic + total_clean)
    toxic, clean = col("toxic"), col("clean")
    log_odds = F.log(
        (toxic / toxic_fraction + settings.prior_count)
        / (clean / (1 - toxic_fraction) + settings.prior_count)
    )
    log_likelihood_ratio = sum(
        coalesce(
            count * F.log(try_divide(count, expected_fraction * (toxic + clean))),
            lit(0),
        )
        for count, expected_fraction in (
            (toxic, toxic_fraction),
            (clean, 1 - toxic_fraction),
        )
    )
    candidates = counts.where(
        (log_odds >= settings.min_log_odds)
        & (log_likelihood_ratio >= settings.min_log_likelihood)
    )
    top_tokens = candidates.orderBy(log_likelihood_ratio.desc(), "token").limit(
        settings.max_lexicon
    )
    lexicon = top_tokens.withColumn("log_odds", log_odds).toArrow()

    other_toxic = total_toxic - lexicon["toxic"].to_numpy().sum()
    other_clean = total_clean - lexicon["clean"].to_numpy().sum()
    default_score = log(
        (other_toxic / toxic_fraction + settings.prior_count)
        / (other_clean / (1 - toxic_fraction) + settings.prior_count)
    )
    tokens = lexicon["token"].to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    return ToxicityModel(
        tokens[order],
        lexicon["log_odds"].to_numpy()[order],
        default_score,
        max_e_value=settings.max_e_value,
    )


def _calibrate(
    model: ToxicityModel, holdout: DataFrame, settings: ToxicityTrainingSettings
) -> dict:
    """Fit the extreme-value distribution to the clean holdout examples, then the logistic curve to the full holdout."""

    def score_segments(texts: list[str]) -> pa.Array:
        words = model.hasher(texts)
        scores = model.word_scores(words)
        peaks = [
            np.array([segment.score for segment in find_maximal_segments(scores[span])])
            for span in words.by_text
        ]
        lengths = pa.array(span.stop - span.start for span in words.by_text)
        return pa.StructArray.from_arrays(
            [lengths, to_list_array(peaks)], ["n_words", "peaks"]
        )

    segment_stats = map_texts(
        "text", score_segments, "struct<n_words: long, peaks: array<double>>"
    ).alias("found")
    scored_docs = materialize(
        holdout.select("doc_id", "label", segment_stats).select(
            "doc_id", "label", "found.*"
        )
    )

    # Peaks-over-threshold fit: no segment scores below min_log_odds, and the excess is exponentially distributed.
    excess = aggregate(
        "peaks", lit(0.0), lambda acc, peak: acc + peak - settings.min_log_odds
    )
    clean_stats = (
        scored_docs.where("label = 0")
        .select("doc_id", "n_words", size("peaks"), excess)
        .toArrow()
        .sort_by("doc_id")
    )
    n_words, n_peaks, total_excess = (
        column.to_numpy().sum() for column in clean_stats.columns[1:]
    )
    decay = float((n_peaks + 1) / (total_excess + 1))
    rate = float((n_peaks + 1) / (n_words + _PRIOR_WORDS)) * exp(
        decay * settings.min_log_odds
    )

    surprisals = transform(
        "peaks", lambda peak: decay * peak - F.log(rate * col("n_words"))
    )
    significant = F.filter(
        surprisals, lambda surprisal: surprisal >= -log(settings.max_e_value)
    )
    total_surprisal = aggregate(
        significant, lit(0.0), lambda acc, surprisal: acc + surprisal
    ).alias("total")
    doc_totals = (
        scored_docs.select("doc_id", "label", total_surprisal)
        .toArrow()
        .sort_by("doc_id")
    )
    coefficients = _fit_logistic_regression(
        np.log1p(doc_totals["total"].to_numpy()), doc_totals["label"].to_numpy()
    )
    return {"rate": rate, "decay": decay, "curve": coefficients}


def _fit_logistic_regression(
    feature: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit a single-feature logistic regression, L2-regularized towards the prior coefficients."""
    if labels.all() or not feature.any():
        return _PRIOR_COEFFICIENTS
    inputs = np.column_stack([np.ones_like(feature), feature])
    weights = np.array(_PRIOR_COEFFICIENTS)
    # This upper bound on the Hessian ensures that every step improves the fit, even on separable data.
    inv_hessian_bound = np.linalg.inv(inputs.T @ inputs / 4 + np.eye(2))
    for _ in range(2000):
        weights -= inv_hessian_bound @ (
            inputs.T @ (sigmoid(inputs @ weights) - labels)
            + weights
            - _PRIOR_COEFFICIENTS
        )
    return tuple(weights.tolist())

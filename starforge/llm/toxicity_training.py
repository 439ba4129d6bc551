"""Train a toxicity lexicon and its weights on labelled documents in any language."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starforge.llm.columns import column, utf8
from starforge.llm.lexicon import STEM_WILDCARD
from starforge.llm.texts import text_udf
from starforge.llm.toxicity import (
    DEFAULT_STRENGTHS,
    DEFAULT_WEIGHTS,
    ToxicityModel,
    tokens_of,
)
from starforge.operators.joins import lookup_join
from starforge.sources.scratch import materialize, scratch_scope

WORD_LENGTHS = range(3, 41)
STEM_LENGTHS = range(4, 10)
# Thresholds for a candidate term: the number of toxic examples containing it, the fraction of its
# occurrences that are toxic, and its log-likelihood ratio against the base rate.
MIN_EXAMPLES = 3
MIN_PRECISION = 0.5
MIN_SIGNIFICANCE = 6.0
# Minimum marginal gain: a term must cover this many toxic examples not covered by earlier terms.
MIN_GAIN = 1.5
COVERAGE_PER_TERM = 0.5
# Candidates collected to the driver per pass. This bounds memory and does not affect the lexicon.
TERMS_PER_PASS = 2000
NEWTON_ITERATIONS = 50


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Iterable[str] = (),
    max_examples: int = 20_000,
    text_col: str = "text",
    id_col: str = "doc_id",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` labelled documents, sampled by a hash of their id.

    The lexicon contains ``seed_terms`` plus the predictive words and stems that best cover the
    toxic examples. The examples are then used to fit the strength of each term and its
    misspellings, and the feature weights. Texts are deduplicated so that repeated wording is not
    mistaken for toxicity.

    Null labels and labels with a null or unknown id are ignored. Conflicting labels for an id or a
    text resolve to toxic. If either class is missing, the model is built from the seed terms alone.
    """
    seed_model = ToxicityModel.from_terms(seed_terms)
    texts = docs.select(column(id_col).alias("id"), utf8(text_col).alias("text"))
    sampled_labels = (
        labels.select(
            column(id_col).alias("id"), column(label_col).cast("boolean").alias("toxic")
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts.select("id").distinct(), "id", "left_semi")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    with scratch_scope():
        examples = materialize(
            texts.join(F.broadcast(sampled_labels), "id")
            .groupBy("id", "toxic")
            .agg(F.min("text").alias("text"))
            .groupBy("text")
            .agg(F.max("toxic").alias("toxic"))
        )
        n_total, n_toxic = examples.agg(F.count("*"), F.count_if("toxic")).first()
        if n_toxic in (0, n_total):
            return seed_model
        terms = [
            *seed_model.strengths,
            *_select_predictive_terms(examples, n_toxic / n_total),
        ]
        model = _fit_strengths(examples, ToxicityModel.from_terms(terms))
        return replace(model, weights=_fit_weights(examples, model))


def _select_predictive_terms(examples: DataFrame, base_rate: float) -> list[str]:
    """Select terms by greedy set cover of the toxic examples, skipping words that merely co-occur."""
    words = text_udf(_distinct_words, "array<string>")("text").alias("words")
    precision = F.col("toxic") / F.col("seen")
    log_likelihood_ratio = F.col("toxic") * F.log(precision / base_rate) + F.coalesce(
        (F.col("seen") - F.col("toxic")) * F.log((1 - precision) / (1 - base_rate)),
        F.lit(0),
    )
    candidates = materialize(
        examples.select("toxic", words)
        .select("toxic", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count_if("toxic").alias("toxic"), F.count("*").alias("seen"))
        .transform(_explode_terms)
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen"))
        .filter(
            (precision >= MIN_PRECISION)
            & (precision > base_rate)
            & (log_likelihood_ratio >= MIN_SIGNIFICANCE)
        )
        .select("term", precision.alias("precision"))
    )
    toxic_examples = examples.filter("toxic").withColumn("example", F.xxhash64("text"))
    inverted_index = materialize(
        toxic_examples.select("example", words)
        .select("example", F.explode("words").alias("word"))
        .transform(_explode_terms)
        .transform(lookup_join, candidates, ["term"])
        .groupBy("term", "precision")
        .agg(F.sort_array(F.collect_set("example")).alias("examples"))
        .filter(F.size("examples") >= MIN_EXAMPLES)
    )
    return _greedy_cover(
        inverted_index, np.unique(toxic_examples.select("example").collect())
    )


def _greedy_cover(candidates: DataFrame, example_ids: np.ndarray) -> list[str]:
    """Repeatedly select the candidate with the highest marginal gain until none reaches ``MIN_GAIN``.

    Each pass scores all candidates in Spark and collects the top ones. Gains never increase, so the
    best collected candidate is the global best while its gain exceeds the batch cutoff. Once none
    does, all candidates are rescored.
    """
    uncovered = np.ones(len(example_ids))
    selected = []
    while top_rows := _top_candidates(candidates, example_ids, uncovered, selected):
        cutoff_gain = top_rows[-1].gain if len(top_rows) == TERMS_PER_PASS else 0
        # Break ties in favor of the longest term, which is least likely to cause false positives.
        top_rows.sort(key=lambda row: (-row.letters, row.term))
        terms = [row.term for row in top_rows]
        precisions = np.array([row.precision for row in top_rows])
        term_indices = np.repeat(
            np.arange(len(top_rows)), [len(row.examples) for row in top_rows]
        )
        example_indices = example_ids.searchsorted(
            np.concatenate([row.examples for row in top_rows])
        )
        gains = np.array([row.gain for row in top_rows])
        while True:
            selected.append(terms[best := gains.argmax()])
            uncovered[example_indices[term_indices == best]] *= (
                1 - COVERAGE_PER_TERM * precisions[best]
            )
            precisions[_overlaps_selected_terms(terms, selected[-1:])] = 0
            gains = np.bincount(term_indices, uncovered[example_indices]) * precisions
            if gains.max() < MIN_GAIN or gains.max() <= cutoff_gain:
                break
        if not cutoff_gain:
            break
    return selected


def _top_candidates(
    candidates: DataFrame,
    example_ids: np.ndarray,
    uncovered: np.ndarray,
    selected: list[str],
) -> list[Row]:
    """Return the candidates with the highest marginal ``gain``, in descending order."""

    def compute_gains(
        terms: pa.Array, precisions: pa.Array, examples: pa.Array
    ) -> pa.Array:
        term_indices = np.repeat(
            np.arange(len(terms)), examples.value_lengths().to_numpy()
        )
        example_indices = example_ids.searchsorted(examples.flatten().to_numpy())
        gains = (
            np.bincount(term_indices, uncovered[example_indices])
            * precisions.to_numpy()
        )
        return pa.array(
            np.where(_overlaps_selected_terms(terms.to_pylist(), selected), 0.0, gains)
        )

    gain = F.arrow_udf(compute_gains, "double").asNondeterministic()(
        "term", "precision", "examples"
    )
    term_length = F.length("term") - F.col("term").endswith(STEM_WILDCARD).cast("int")
    return (
        candidates.withColumns({"gain": gain, "letters": term_length})
        .filter(F.col("gain") >= MIN_GAIN)
        .orderBy(F.desc("gain"), F.desc("letters"), "term")
        .take(TERMS_PER_PASS)
    )


def _overlaps_selected_terms(terms: list[str], selected: list[str]) -> list[bool]:
    """Flag selected terms, their stems, and extensions of selected stems to avoid double counting."""
    bare_terms = [term.removesuffix(STEM_WILDCARD) for term in selected]
    excluded = {
        *selected,
        *(word[:size] + STEM_WILDCARD for word in bare_terms for size in STEM_LENGTHS),
    }
    stems = tuple(word for word, term in zip(bare_terms, selected) if word != term)
    return [
        term in excluded or term.removesuffix(STEM_WILDCARD).startswith(stems)
        for term in terms
    ]


def _distinct_words(texts: list[bytes]) -> Iterator[list[str]]:
    for text in texts:
        yield [word for word in set(tokens_of(text)) if len(word) in WORD_LENGTHS]


def _explode_terms(words: DataFrame) -> DataFrame:
    """Explode each row into one ``term`` for its ``word`` and one for each stem of that word.

    A stem is counted once per word it prefixes, so word families are detected from few examples.
    """
    stems = (
        F.when(
            F.length("word") > size,
            F.concat(F.substring("word", 1, size), F.lit(STEM_WILDCARD)),
        )
        for size in STEM_LENGTHS
    )
    return words.withColumn("term", F.explode(F.array("word", *stems))).dropna(
        subset="term"
    )


def _fit_strengths(examples: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Set each term's strength at each edit distance to the smoothed precision of its hits.

    Fuzzy matches that occur in clean examples are allowlisted and produce no hits. Those that occur
    only once still count, as they estimate how often an unseen benign word is a false positive.
    """
    variant_counts = (
        examples.select("toxic", model.evidence(F.col("text")).alias("evidence"))
        .selectExpr(
            "toxic", "evidence.hits.word", "evidence.hits.term", "evidence.hits.edits"
        )
        .select(
            "toxic", F.inline(F.array_distinct(F.arrays_zip("word", "term", "edits")))
        )
        .groupBy("word", "term", "edits")
        .agg(
            F.count_if("toxic").alias("toxic"),
            F.count_if(~F.col("toxic")).alias("clean"),
        )
        .withColumn(
            "ordinary", F.expr("clean > 0 AND (edits > 0 OR clean > toxic + 1)")
        )
    )
    allowlist = []
    label_counts = defaultdict(lambda: np.zeros(2))
    for row in variant_counts.collect():
        if row.ordinary:
            allowlist.append(row.word)
        if not row.ordinary or row.clean == 1:
            label_counts[row.term, row.edits] += (
                row.toxic * (not row.ordinary),
                row.clean,
            )
    strengths = {term: list(DEFAULT_STRENGTHS) for term in model.strengths}
    for (term, edits), (n_toxic, n_clean) in label_counts.items():
        strengths[term][edits] = float(
            (n_toxic + DEFAULT_STRENGTHS[edits]) / (n_toxic + n_clean + 1)
        )
    monotonic_strengths = {
        term: np.minimum.accumulate(values).tolist()
        for term, values in strengths.items()
    }
    return ToxicityModel(monotonic_strengths, sorted(allowlist))


def _fit_weights(examples: DataFrame, model: ToxicityModel) -> list[float]:
    """Fit logistic regression by Newton's method, L2-regularized toward the default weights."""
    rows = examples.select("toxic", model.evidence(F.col("text"))["signals"]).collect()
    labels, features = (np.array(values, float) for values in zip(*sorted(rows)))
    weights = prior = np.array(DEFAULT_WEIGHTS)
    for _ in range(NEWTON_ITERATIONS):
        scores = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (scores - labels) + weights - prior
        hessian = (features.T * scores * (1 - scores)) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(math.hypot(*step), 1)
    return weights.tolist()

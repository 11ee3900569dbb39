"""Toxicity scoring with weak supervision.

1. Word and stem lexicons are mined from any labelled documents and added to the seed voters (labelling functions).
2. The voters are applied to every document, and a label model learns their accuracies and correlations from the counts.
3. Its posteriors are used as soft labels to train a linear classifier on a sample. The classifier learns a weight per
   term and generalises to terms outside the lexicons.

Only aggregates per term and per vote pattern are shuffled. Scoring is a single pass with no shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit

from touchline.llm import corpus
from touchline.llm.arrays import list_array, struct_array
from touchline.llm.label_model import (
    MAX_LABELING_FUNCTIONS,
    LabelModel,
    fit_label_model,
    sigmoid,
)
from touchline.llm.voters import (
    CLEAN,
    WORDS_PER_HIT,
    LexiconVoter,
    TermBatch,
    Voter,
    build_seed_voters,
    get_toxic_terms,
    compute_vote_bitmasks,
)
from touchline.operators.keys import look_up
from touchline.runtime import materialize

# Minimum prominence-weighted count of toxic documents for a term to indicate toxicity.
MIN_SUPPORT = 2.5
# Minimum precision (toxic support / total support) for a term to enter the classifier's vocabulary, the "likely"
# lexicons and the "sure" lexicons, respectively.
WEIGHED, LIKELY, SURE = 0.6, 0.8, 0.95
# L2 regularisation shrinks the classifier's weights towards 0, or towards SEED_WEIGHT for seed lexicon terms.
L2_PENALTY = 0.002
SEED_WEIGHT = 25.0
TRAINING_STEPS = 300

SoftLabelFn = Callable[[pa.RecordBatch, TermBatch], np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over ``vocabulary``, with the voters and label model used to train it.

    Features are term counts divided by the square root of the text length, so a few terms are enough to flag a short
    text while a long text needs them to occur consistently.
    """

    voters: Sequence[Voter]
    label_model: LabelModel
    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.StructArray:
        terms = TermBatch(texts)
        text_idx, term_idx = terms.among(self.vocabulary)
        logits = (
            np.bincount(text_idx, self.weights[term_idx], len(texts))
            * _length_norm(terms.words)
            + self.bias
        )
        return struct_array(score=sigmoid(logits))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    voters: Sequence[Voter] | None = None,
    max_examples: int = 30_000,
    max_terms: int = 5_000,
) -> ToxicityModel:
    """Fit a toxicity model on ``docs``, with optional 0/1 ``labels`` for any subset of them.

    The label model is fitted on all documents. Lexicons are mined from at most ``max_examples`` labelled documents.
    The classifier is trained on at most as many documents, using the true label for those in the labelled sample and
    the posterior for the rest. Both steps select the top ``max_terms`` terms by support.

    Labels with a null id or value are ignored, and an id with several labels takes the maximum. Null text is treated
    as empty. With no documents, the model relies on the seed lexicons alone.
    """
    docs = docs.select(
        col(id_column).alias("id"), corpus.readable(text_column).alias("text")
    )
    if labels is None:
        labels = docs.select(
            col("id").alias(id_column), lit(0).alias(label_column)
        ).limit(0)
    labels = labels.select(
        col(id_column).alias("id"), col(label_column).cast("double").alias("known")
    ).dropna()
    labels = labels.groupBy("id").agg(F.max("known").alias("known"))

    seed_voters = build_seed_voters() if voters is None else voters
    docs_with_labels = docs.join(
        broadcast(materialize(corpus.sample(labels, max_examples, "id"))), "id", "left"
    )
    voters = [
        *seed_voters,
        *_mine_lexicons(docs_with_labels.where("known IS NOT NULL"), max_terms),
    ]
    voters.append(
        LexiconVoter("nothing_listed", get_toxic_terms(voters), CLEAN, by_absence=True)
    )
    if len(voters) > MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"There are {len(voters)} voters with the mined ones; at most {MAX_LABELING_FUNCTIONS} are possible."
        )
    label_model = _fit_label_model(docs, labels, voters)

    def get_soft_labels(batch: pa.RecordBatch, terms: TermBatch) -> np.ndarray:
        return pc.coalesce(
            batch["known"], label_model.posterior(compute_vote_bitmasks(voters, terms))
        ).to_numpy()

    examples = docs_with_labels.where(
        corpus.chance("id") < max_examples / max(docs.count(), 1)
    )
    indicative_terms = _select_indicative_terms(
        examples, get_soft_labels, WEIGHED, max_terms
    )["term"].to_numpy()
    vocabulary = np.union1d(indicative_terms, get_toxic_terms(voters))
    vectors = _vectorize_examples(examples, get_soft_labels, vocabulary, max_examples)
    weights, bias = _fit_logistic_regression(
        vectors, SEED_WEIGHT * np.isin(vocabulary, get_toxic_terms(seed_voters))
    )
    return ToxicityModel(voters, label_model, vocabulary, weights, bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the probability that the text is toxic, replacing any existing one.

    Null or empty text scores the same as any text with no vocabulary terms. Texts are never truncated, identical
    texts get identical scores, duplicate rows are preserved, and only ``text_column`` is read.
    """
    return corpus.expand_struct(
        docs, corpus.apply_text_udf(model.score, "score double", text_column)
    )


def _length_norm(word_counts: np.ndarray) -> np.ndarray:
    return 1 / np.sqrt(word_counts + 20.0)


def _mine_lexicons(examples: DataFrame, max_terms: int) -> list[LexiconVoter]:
    mined = _select_indicative_terms(
        examples, lambda batch, _: batch["known"].to_numpy(), LIKELY, max_terms
    )
    term_hashes, is_stem, precision = (
        mined[name].to_numpy() for name in ("term", "is_stem", "precision")
    )
    is_high_precision = precision >= SURE
    return [
        LexiconVoter(f"{tier}_{kind}", term_hashes[tier_mask & kind_mask])
        for tier, tier_mask in (
            ("sure", is_high_precision),
            ("likely", ~is_high_precision),
        )
        for kind, kind_mask in (("words", ~is_stem), ("stems", is_stem))
    ]


def _select_indicative_terms(
    examples: DataFrame, beliefs: SoftLabelFn, min_precision: float, max_terms: int
) -> pa.Table:
    """Return the top ``max_terms`` terms by toxic support among those meeting ``MIN_SUPPORT`` and ``min_precision``."""
    partial_sums = examples.mapInArrow(
        partial(_sum_term_scores, beliefs),
        "term bigint, is_stem boolean, toxic float, total float",
    )
    totals = partial_sums.groupBy("term", "is_stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("total").alias("total")
    )
    scored = totals.withColumns(
        {
            "toxic": F.round("toxic", 3),
            "precision": expr("round(toxic / (total + 0.5), 4)"),
        }
    )
    candidates = scored.where(
        (col("toxic") >= MIN_SUPPORT) & (col("precision") >= min_precision)
    )
    return candidates.orderBy(desc("toxic"), "term").limit(max_terms).toArrow()


def _sum_term_scores(
    beliefs: SoftLabelFn, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum each term's prominence (scaled term frequency, 0 to 1) per batch, in total and weighted by soft label."""
    for batch in corpus.split_batches(batches):
        terms = TermBatch(batch["text"])
        pairs, counts = np.unique(terms.text << 32 | terms.term, return_counts=True)
        text_idx = pairs >> 32
        term_idx = pairs & 0xFFFFFFFF
        prominence = np.minimum(counts * WORDS_PER_HIT / terms.words[text_idx], 1)
        toxic = np.bincount(term_idx, prominence * beliefs(batch, terms)[text_idx])
        total = np.bincount(term_idx, prominence)
        columns = [
            terms.different.to_numpy(),
            terms.is_stem,
            toxic.astype(np.float32),
            total.astype(np.float32),
        ]
        yield pa.record_batch(columns, ["term", "is_stem", "toxic", "total"])


def _fit_label_model(
    docs: DataFrame, labels: DataFrame, voters: Sequence[Voter]
) -> LabelModel:
    """Fit the label model on vote pattern counts. ``MAX_LABELING_FUNCTIONS`` bounds how many patterns are collected."""
    pattern = corpus.apply_text_udf(
        lambda texts: pa.array(compute_vote_bitmasks(voters, TermBatch(texts))),
        "bigint",
        "text",
    )
    votes = look_up(docs.select("id", pattern.alias("pattern")), labels, ["id"])
    counts = votes.groupBy("pattern", "known").count().toArrow()
    counts = counts.sort_by([(name, "ascending") for name in counts.column_names])
    return fit_label_model(
        *(column.to_numpy() for column in counts),
        np.array([voter.label for voter in voters]),
    )


def _vectorize_examples(
    examples: DataFrame, beliefs: SoftLabelFn, vocabulary: np.ndarray, limit: int
) -> pa.Table:
    """Collect soft labels (``belief``) and sparse features (``terms``, ``values``) for up to ``limit`` unique texts."""

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in corpus.split_batches(batches):
            terms = TermBatch(batch["text"])
            text_idx, term_idx = terms.among(vocabulary)
            pairs, counts = np.unique(text_idx << 32 | term_idx, return_counts=True)
            text_idx = pairs >> 32
            offsets = np.searchsorted(pairs >> 32, np.arange(len(batch) + 1))
            features = list_array(pairs & 0xFFFFFFFF, offsets), list_array(
                counts * _length_norm(terms.words[text_idx]), offsets
            )
            columns = [batch["draw"], beliefs(batch, terms), *features]
            yield pa.record_batch(columns, ["draw", "belief", "terms", "values"])

    with_sample_key = examples.select(
        corpus.chance("text").alias("draw"), "text", "known"
    )
    vectors = with_sample_key.mapInArrow(
        vectorize_batches,
        "draw double, belief double, terms array<bigint>, values array<double>",
    )
    return vectors.distinct().orderBy("draw", "belief").limit(limit).toArrow()


def _fit_logistic_regression(
    vectors: pa.Table, prior: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias by minimising cross-entropy against the soft labels with Rprop (Riedmiller, 1993).

    One clean pseudo-example keeps the bias low when there are no other examples.
    """
    term_lists = vectors["terms"].combine_chunks()
    targets = vectors["belief"].to_numpy()
    row_idx = term_lists.value_parent_indices().to_numpy()
    term_idx = term_lists.flatten().to_numpy()
    values = vectors["values"].combine_chunks().flatten().to_numpy()
    params = np.append(prior, 0)
    step_sizes = np.full(len(prior) + 1, 0.1)
    prev_grad = 0
    for _ in range(TRAINING_STEPS):
        weights, bias = params[:-1], params[-1]
        errors = (
            sigmoid(
                np.bincount(row_idx, weights[term_idx] * values, len(targets)) + bias
            )
            - targets
        )
        weight_grad = np.bincount(
            term_idx, errors[row_idx] * values, len(prior)
        ) + L2_PENALTY * (weights - prior)
        grad = np.append(weight_grad, errors.sum() + sigmoid(bias) - 0.01)
        step_sizes *= np.select(
            [grad * prev_grad > 0, grad * prev_grad < 0], [1.2, 0.5], 1
        )
        prev_grad = np.where(grad * prev_grad < 0, 0, grad)
        params -= np.sign(prev_grad) * np.minimum(step_sizes, 2, out=step_sizes)
    return params[:-1], float(params[-1])

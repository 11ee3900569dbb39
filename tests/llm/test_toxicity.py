"""Tests for weak supervision on synthetic votes and texts, and for held-out accuracy on the sample dataset."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    data_dir,
    create_documents_df,
    generate_text,
    table,
    add_conflicting_columns,
    create_text_df,
)
from touchline.llm import queries, toxicity, voters
from touchline.llm.label_model import fit_label_model

# Invented insults that do not appear in any seed lexicon.
SLURS = ("zorgblat", "zorgnik", "quuxface")


def test_label_model_learns_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(200_000) < 0.3
    fire_rates = [(0.05, 0.8), (0.1, 0.7), (0.2, 0.6), (0.02, 0.5), (0.7, 0.1)]
    vote_masks = [
        rng.random(len(is_toxic)) < np.where(is_toxic, toxic_rate, clean_rate)
        for clean_rate, toxic_rate in fire_rates
    ]
    vote_masks.append(vote_masks[2] ^ (rng.random(len(is_toxic)) < 0.02))
    voter_labels = np.array([1, 1, 1, 1, 0, 1])
    patterns, counts = np.unique(
        sum(mask << bit for bit, mask in enumerate(vote_masks)), return_counts=True
    )
    model = fit_label_model(
        patterns, np.full(len(patterns), np.nan), counts, voter_labels
    )

    assert model.prior == pytest.approx(0.3, abs=0.03)
    accuracies = [
        (is_toxic[mask] == label).mean()
        for mask, label in zip(vote_masks, voter_labels)
    ]
    assert model.accuracies == pytest.approx(accuracies, abs=0.05)
    assert model.parents[5] == 2 or model.parents[2] == 5
    baseline, with_correlated_vote = model.posterior(np.array([0b000110, 0b100110]))
    assert with_correlated_vote == pytest.approx(baseline, abs=0.1)


def test_each_seed_voter_fires_on_its_example():
    # Synthetic examples, one per voter.
    texts = [
        "You IDIOT",
        "what scum",
        "bullshit",
        "thank you",
        "shut up",
        "go to hell",
        "f**k",
        "GET OUT NOW YOU!",
    ]
    bitmasks = voters.compute_vote_bitmasks(
        voters.build_seed_voters(),
        voters.TermBatch(pa.array([*texts, f"idiot {generate_text(900, 0)}"])),
    )
    assert bitmasks.tolist() == [*(1 << bit for bit in range(8)), 0]


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    texts = [
        generate_text(80, doc_id) + f" {SLURS[doc_id % 3]}" * 3 * (doc_id % 5 == 0)
        for doc_id in range(400)
    ]
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs_df = create_text_df(
        spark, [*enumerate([*texts, *EDGE_CASE_TEXTS]), (0, texts[0]), (None, "no id")]
    )
    labels_df = spark.createDataFrame(label_rows, "doc_id bigint, toxic int")
    return toxicity.fit_toxicity(
        add_conflicting_columns(docs_df, "known", "toxic"),
        add_conflicting_columns(labels_df, "text"),
    )


def test_scores_depend_on_density_of_mined_terms_and_stems(spark, model):
    toxic = [
        f"{generate_text(60, 'a')} quuxface Zorgnik",
        generate_text(5000, "b") + " zorgblat" * 90,
        "stupid worthless idiot",
    ]
    clean = [generate_text(60, "c"), f"{generate_text(50_000, 'd')} zorgblat"]
    unseen_forms = f"{generate_text(40, 'e')} zorgling zorgful"
    scores = collect_by_doc_id(
        toxicity.score_toxicity(
            create_documents_df(spark, [*toxic, unseen_forms, *clean]), model
        ),
        "score",
    )
    assert min(scores[:3]) > 0.9 and max(scores[4:]) < 0.02
    assert scores[3] > 10 * max(scores[4:])


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark, model):
    docs_df = add_conflicting_columns(
        create_text_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]), "score"
    )
    scores = collect_by_doc_id(toxicity.score_toxicity(docs_df, model), "score")
    assert len(scores) == 2 * len(EDGE_CASE_TEXTS)
    assert 0 < min(scores) == max(scores) < 0.1


def test_falls_back_to_seed_lexicons_without_training_data(spark):
    model = toxicity.fit_toxicity(create_documents_df(spark, []))
    assert toxicity.score_toxicity(create_documents_df(spark, []), model).isEmpty()
    clean_score, toxic_score = collect_by_doc_id(
        toxicity.score_toxicity(
            create_documents_df(spark, ["hello", "stupid idiot"]), model
        ),
        "score",
    )
    assert clean_score < 0.1 < 0.9 < toxic_score


def test_held_out_precision_and_recall(spark):
    labels = table("labels", "sf0.1")
    ground_truth = dict(zip(labels["doc_id"], labels["toxic"]))
    scored_rows = (
        queries.toxicity_scores(spark, data_dir("sf0.1")).where("held_out").collect()
    )
    predicted, actual = np.array(
        [
            (row.predicted, ground_truth[row.doc_id])
            for row in scored_rows
            if row.doc_id in ground_truth
        ]
    ).T
    assert (predicted & actual).sum() >= 0.88 * max(predicted.sum(), actual.sum())

"""Test which data the pipeline's decontamination stage is fitted on. All texts are synthetic."""

import corpus_pipeline
from tests.llm.support import create_documents_df, generate_text
from tests.support.compare import collect_sorted_tuples
from touchline.llm import decontamination, latent


def test_latent_space_is_fitted_without_sampling_or_truncation(
    spark, tmp_path, monkeypatch
):
    item = generate_text(30, "item")
    training_texts = []
    texts = [
        f"{generate_text(2000, 0)} {item}",
        *(generate_text(5, i) for i in range(1, 2500)),
    ]

    def spy_fit_space(vocabulary, idf_df, training_df, rank):
        training_texts.extend(row.text for row in training_df.collect())
        return latent.fit_space(vocabulary, idf_df, training_df, rank)

    monkeypatch.setattr(decontamination, "fit_space", spy_fit_space)
    create_documents_df(spark, [item], "item_id").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    clean_df = corpus_pipeline.drop_benchmark_leaks(
        spark, create_documents_df(spark, texts), str(tmp_path)
    )
    assert sorted(training_texts) == sorted([item, *texts])
    assert collect_sorted_tuples(clean_df, "doc_id") == [
        (doc_id,) for doc_id in range(1, 2500)
    ]

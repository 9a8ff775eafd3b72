"""End-to-end tests on a synthetic corpus with low-quality text, duplicates and a repeated passage."""

import corpus_pipeline
from gatehouse.llm.bpe import MULTILINGUAL_RANKS, decode_ids, read_ranks
from gatehouse.llm.corpus import materialize, vocabulary_path
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    table,
    with_conflicting_columns,
)


def write_labels(spark, data_dir, rows):
    table(spark, rows, "doc_id long, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )


def test_each_stage_produces_expected_output(spark, tmp_path):
    passage = generate_text(1000, 60)
    texts = [
        generate_text(i, 300).replace(" ", " " if i % 4 else "### ") for i in range(40)
    ]
    texts += [
        generate_text(40, 3000),
        apply_random_edits(generate_text(40, 3000), 0),
        texts[1],
    ]
    texts += [
        f"{generate_text(43, 200)}<{passage}>",
        f"{generate_text(44, 200)}({passage})",
    ] + EDGE_CASE_TEXTS
    write_labels(spark, tmp_path, [(i, int(i % 4 > 0)) for i in range(40)])
    docs_df, stage_outputs = (
        with_conflicting_columns(
            documents(spark, texts), "score", "row", "spans", "size"
        ),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_df.dtypes
        stage_outputs.append(
            {row.doc_id: row.text for row in docs_df.where("doc_id < 45").collect()}
        )

    quality_filtered, deduplicated, repeats_removed, mixed = stage_outputs
    assert set(quality_filtered) == {i for i in range(45) if i % 4 or i >= 40}
    assert set(deduplicated) == set(quality_filtered) - {41, 42}
    assert repeats_removed == deduplicated | {44: f"{generate_text(44, 200)}()"}
    assert set(mixed) <= set(repeats_removed) and docs_df.count() > len(mixed)
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    decoded_df = decode_ids(encoded_df, read_ranks(vocabulary_path(MULTILINGUAL_RANKS)))
    assert [row.decoded.decode() for row in decoded_df.collect()] == [
        row.text for row in docs_df.collect()
    ]


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    write_labels(spark, tmp_path, [])
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

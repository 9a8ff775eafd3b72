"""Tests for source mixing against per-source targets computed in pure Python."""

from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import col, lit

from gatehouse.llm.mixing import MixConfig, mix_sources, permute_index, source_mixing
from tests.comparing import collect_column, rows_of
from tests.llm.brute_force import words
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

SMALL_BLOCKS = MixConfig(block_words=16, shard_blocks=32)


def reference_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle([3, 1, 2])))
    targets = {}
    while True:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        over_cap = [
            source
            for source in weights
            if allocations[source] > 2 * source_sizes[source]
        ]
        if not over_cap:
            return targets | allocations
        for source in over_cap:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


def assert_meets_targets(docs, report):
    docs, source_sizes, sampled_words = (
        {row["doc_id"]: row for row in rows_of(docs)},
        Counter(),
        Counter(),
    )
    for doc in docs.values():
        source_sizes[doc["source"]] += len(words(doc["text"]))
    targets = reference_targets(source_sizes)
    assert sorted(row["doc_id"] for row in report) == sorted(docs)
    for row in report:
        doc = docs[row["doc_id"]]
        assert (row["size"], row["source_size"]) == (
            len(words(doc["text"])),
            source_sizes[doc["source"]],
        )
        assert row["target"] == pytest.approx(targets[doc["source"]])
        assert 0 <= row["taken"] <= 2 * row["size"]
        sampled_words[doc["source"]] += row["taken"]
    assert sampled_words == pytest.approx(targets, abs=0.51)


@pytest.fixture(scope="module")
def odd_mix(spark):
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(i, 5 + 7 * i) for i in range(40)]
        + [generate_text(99, 5000)]
    )
    sources = (
        ["blank"] * 3 + ["tiny"] + ["web", "web", "Zeta", None, "é", "", "web"] * 7
    )
    docs_df = with_conflicting_columns(
        documents(spark, texts, sources=sources), "size", "row", "id", "words"
    )
    return mix_sources(docs_df, SMALL_BLOCKS)


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_permutation_contains_each_index_once(spark, size):
    permuted = collect_column(
        spark.range(size).select(permute_index(col("id"), lit(size), lit(5)))
    )
    assert sorted(permuted) == list(range(size))
    assert sum(abs(a - b) == 1 for a, b in zip(permuted, permuted[1:])) < 10


def test_edge_case_sources_meet_targets_regardless_of_partitioning(odd_mix):
    report = rows_of(odd_mix.report().orderBy("doc_id"))
    assert_meets_targets(odd_mix.docs, report)
    repartitioned_mix = mix_sources(odd_mix.docs.repartition(5), SMALL_BLOCKS)
    assert rows_of(repartitioned_mix.report().orderBy("doc_id")) == report


def test_documents_and_blocks_contain_sampled_words(odd_mix):
    mixed_docs, blocks, word_counts = (
        odd_mix.documents(),
        rows_of(odd_mix.blocks()),
        Counter(),
    )
    assert mixed_docs.dtypes == odd_mix.docs.dtypes
    mixed_docs = rows_of(mixed_docs)
    for row in mixed_docs:
        assert row["n_chars"] == len(row["text"])
        word_counts[row["doc_id"]] += len(words(row["text"]))
    assert word_counts == Counter(
        {row["doc_id"]: row["taken"] for row in rows_of(odd_mix.report())}
    )
    assert Counter(w for row in mixed_docs for w in words(row["text"])) == Counter(
        w for row in blocks for w in words(row["text"])
    )
    assert sorted(row["shard"] * 32 + row["slot"] for row in blocks) == list(
        range(len(blocks))
    )
    assert (
        max(
            Counter(b["source"] for b in blocks if len(words(b["text"])) != 16).values()
        )
        <= 2
    )
    assert len({row["source"] for row in blocks if row["shard"] == 0}) > 2


def test_explicit_source_weights_with_duplicate_rows(spark):
    docs_df = documents(
        spark, ["a b c d"] * 6, [1, 1, None, 2, 3, 4], ["x", "x", "x", None, None, "y"]
    )
    mix = mix_sources(docs_df, MixConfig({"x": 3, None: 1}, share=1.0, block_words=3))
    sampled_words = Counter()
    for row in rows_of(mix.documents()):
        sampled_words[row["source"]] += len(words(row["text"]))
    assert sampled_words == {"x": 18, None: 6}
    assert mix.report().count() == 6


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_samples_nothing_from_empty_or_blank_corpus(spark, texts):
    report_df = mix_sources(documents(spark, texts)).report()
    assert sorted(report_df.collect()) == [
        (doc_id, 0, 0, 0.0, 0) for doc_id in range(len(texts))
    ]


def test_sample_corpus_meets_targets_without_python_udfs(spark, small_dir):
    report_df = source_mixing(spark, small_dir)
    assert_meets_targets(
        spark.read.parquet(f"{small_dir}/documents.parquet"), rows_of(report_df)
    )
    assert "Python" not in report_df._jdf.queryExecution().executedPlan().toString()

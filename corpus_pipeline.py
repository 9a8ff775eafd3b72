"""Pipeline from raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes the session, the previous stage's output, and the data directory. All but the last
preserve the input schema. See the underlying operators for how nulls, duplicate rows and empty
tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from gatehouse.llm.bpe import MULTILINGUAL_RANKS, encode_texts, read_ranks
from gatehouse.llm.corpus import read_table, materialize, vocabulary_path
from gatehouse.llm.labelled import read_training_labels
from gatehouse.llm.mixing import mix_sources
from gatehouse.llm.ranking import drop_low_quality
from gatehouse.llm.repeats import remove_repeats
from gatehouse.llm.simhash import drop_near_duplicates


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the cutoff of a quality model trained on the labels in ``sf_dir``."""
    return drop_low_quality(docs, read_training_labels(spark, sf_dir, "quality"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100 bytes or more, keeping the first occurrence."""
    return remove_repeats(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document sampled twice yields two rows."""
    return mix_sources(docs).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its packed ``token_ids`` and token count."""
    return encode_texts(docs, read_ranks(vocabulary_path(MULTILINGUAL_RANKS))).drop(
        "text"
    )


STAGES = [
    ("quality_classifier", keep_good),
    ("simhash_near_dedup", keep_one_copy),
    ("suffix_array_dedup", cut_repeats),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

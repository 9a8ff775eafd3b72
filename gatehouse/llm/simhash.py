"""Near-duplicate document detection using SimHash (Charikar, 2002) and a Gray-order index."""

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lower,
    lpad,
    min_by,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from gatehouse.llm.corpus import map_values, read_table, materialize, utf8_bytes
from gatehouse.llm.gray_index import PAGE_SIZE, find_hamming_edges
from gatehouse.llm.groups import assign_component_ids
from gatehouse.operators.skew import salted_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, i, None) for i in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED))
    n_set, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        n_set += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * n_set > n_shingles).view(np.int64).item()


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms a
    single shingle, and a text with no words has fingerprint zero.
    """
    return map_values(
        utf8_bytes(text),
        lambda: partial(_compute_fingerprint, shingle_words=shingle_words),
        "long",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Every pair of fingerprints within Hamming distance ``max_distance`` is linked, and
    ``component_id`` is the smallest id in the connected component. Null and empty texts have
    fingerprint zero and are matched normally. Duplicate rows each get a result. Null ids are never
    chosen to identify a component, so a component with only null ids has a null ``component_id``.
    Columns other than ``doc_id`` and ``text`` are ignored, and empty input returns no rows.
    """
    hashed = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    )
    edges = find_hamming_edges(distinct, max_distance, page_size)
    components = assign_component_ids(
        edges, distinct.withColumnRenamed("fingerprint", "node")
    )
    groups = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return salted_join(hashed, groups, ["fingerprint"], ["doc_id"]).select(
        "doc_id", "fingerprint", coalesce("component_id", "id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each group, preserving all columns.

    Ties on id are broken by the lowest row hash. Rows with a null id are all kept, because they
    cannot be distinguished from other rows in their group.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    min_ids = groups.where("doc_id = component_id").select("doc_id")
    rows = docs.join(min_ids, "doc_id", "left_semi").select(
        "doc_id", struct("*").alias("row")
    )
    deduped = rows.groupBy("doc_id").agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return docs.where("doc_id IS NULL").unionByName(deduped.select("row.*"))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))

"""Mix sources to target weights in fixed-length blocks. No Python runs on the executors.

Each source's words are packed into numbered blocks. Every slot in an output shard is randomly
assigned a source, and each source's draws are mapped through a pseudorandom permutation of its
block numbers, reshuffled on every pass. Slots are then joined to blocks on source and block number.
No step sorts or groups an entire source in one task, and all randomness is hash-based, so the
output is deterministic.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from gatehouse.llm.corpus import SPACE, WORD, read_table, materialize
from gatehouse.operators.columns import with_columns_evaluated_once
from gatehouse.operators.ordered import count_before, sum_before, with_running
from gatehouse.operators.skew import salted_join, get_shuffle_partitions

_SWAP_ROUNDS = 48
_TICKET_BATCH_SIZE = 4096
_ROW_KEY = ["row_hash", "id"]


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a mixture.

    ``weights`` is either a mapping from source to weight, where unlisted sources get zero, or a
    sequence cycled over the sources in code point order, nulls last. The target word count is
    ``share`` times that of the corpus, and no word is sampled more than ``max_passes`` times.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    share: float = 1.5
    max_passes: int = 2
    block_words: int = 1024
    shard_blocks: int = 256
    seed: int = 0


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``0 .. size - 1``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which supports any size and
    needs no lookup table.
    """

    def swap_or_not(position: Column, round_no: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_no), size) - position, size)
        should_swap = xxhash64(key, round_no, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    return aggregate(lit(list(range(_SWAP_ROUNDS))), index.cast("long"), swap_or_not)


def _source_join_key(source: Column) -> Column:
    """Build a non-null join key for ``source`` that sorts the null source last."""
    return coalesce(concat(lit("+"), source.cast("string")), lit("~"))


def _row_key() -> list[Column]:
    return [
        xxhash64("doc_id", "text", "source").alias("row_hash"),
        coalesce("doc_id", lit(0)).alias("id"),
    ]


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        keys = transform(lit(list(weights)).cast("array<string>"), _source_join_key)
        lookup = map_from_arrays(
            keys, lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn("weight", coalesce(lookup[col("origin")], lit(0.0)))
    cycle = lit([float(weight) for weight in weights])
    numbered = with_running(materialize(sources), [], ["origin"], number=count_before())
    return numbered.withColumn(
        "weight", cycle[(col("number") % len(weights)).cast("int")]
    )


def _compute_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target`` word count by weight, redistributing excess over caps."""
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = materialize(_with_weights(source_sizes, config.weights))
    cap = col("source_size") * config.max_passes
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight > cap
        total, n_capped, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        updated = (
            (config.share * total - n_capped) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if updated <= words_per_weight:
            target = least(col("weight") * words_per_weight, cap.cast("double"))
            return sources.select("origin", "source_size", target.alias("target"))
        words_per_weight = updated


def _compute_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Convert each target to a block count, ``n_draws``: full passes plus a partial pass."""

    def count_blocks(words_expr: str) -> Column:
        return expr(f"({words_expr} + {block_words - 1}) div {block_words}")

    n_passes = expr("n_wanted div source_size")
    return (
        targets.select(
            "origin", "source_size", F.round("target").cast("long").alias("n_wanted")
        )
        .where("n_wanted > 0")
        .withColumn("n_blocks", count_blocks("source_size"))
        .withColumn(
            "n_draws",
            n_passes * col("n_blocks") + count_blocks("n_wanted % source_size"),
        )
    )


def _allocate_shard_slots(quotas: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the ``slots`` of each ``shard`` to sources.

    Each draw gets a global index, ``ticket``, which is permuted across all slots. Per-shard counts
    are therefore multinomial, conditioned on every source meeting its quota exactly.
    """
    n_slots = lit(quotas.agg(F.sum("n_draws")).first()[0] or 1).cast("long")
    numbered = with_running(
        quotas, [], ["origin"], first_ticket=sum_before(col("n_draws"))
    )
    last_ticket = col("first_ticket") + col("n_draws") - 1
    batch_starts = sequence(
        "first_ticket", last_ticket, lit(_TICKET_BATCH_SIZE).cast("long")
    )
    tickets = sequence("run", least(col("run") + _TICKET_BATCH_SIZE - 1, last_ticket))
    return materialize(
        numbered.withColumn("run", explode(batch_starts))
        .repartition(get_shuffle_partitions(quotas.sparkSession), "run")
        .withColumn("ticket", explode(tickets))
        .withColumn("place", permute_index(col("ticket"), n_slots, lit(config.seed)))
        .groupBy(
            *quotas.columns, expr(f"place div {config.shard_blocks}").alias("shard")
        )
        .agg(
            sort_array(collect_list(col("place") % config.shard_blocks)).alias("slots")
        )
    )


def _assign_blocks_to_slots(allocations: DataFrame, config: MixConfig) -> DataFrame:
    """Assign each slot a ``block``, a ``pass_no`` and a capacity in words (``room``).

    A source's partial block comes last in each pass, and its final draw is truncated to the target.
    """
    draws = with_running(
        allocations, ["origin"], ["shard"], first_draw=sum_before(F.size("slots"))
    )
    index = col("index")
    n_full = expr(f"source_size div {config.block_words}")
    key = xxhash64("origin", "pass_no", lit(config.seed))
    word_offset = col("pass_no") * col("source_size") + index * config.block_words
    # Materialize for accurate size statistics. Spark would otherwise use the pre-explode estimate.
    return materialize(
        draws.repartition(
            get_shuffle_partitions(allocations.sparkSession), "origin", "shard"
        )
        .select("*", posexplode("slots").alias("nth", "slot"))
        .withColumn("pass_no", expr("(first_draw + nth) div n_blocks"))
        .withColumn("index", expr("(first_draw + nth) % n_blocks"))
        .select(
            *("origin", "shard", "slot", "pass_no"),
            when(index < n_full, permute_index(index, n_full, key))
            .otherwise(index)
            .alias("block"),
            least(col("n_wanted") - word_offset, lit(config.block_words)).alias("room"),
        )
    )


def _pieces(packed: DataFrame, slots: DataFrame, block_words: int) -> DataFrame:
    """Compute the span ``[first_word, end_word)`` that each document contributes to each slot."""
    block_ids = expr(
        f"sequence(offset div {block_words}, (offset + size - 1) div {block_words})"
    )
    start = col("block") * block_words - col("offset")
    return (
        packed.where("size > 0")
        .withColumn("block", explode(block_ids))
        .join(slots, ["origin", "block"])
        .withColumn("first_word", greatest(start, lit(0)).cast("int"))
        .withColumn("end_word", least(start + col("room"), col("size")).cast("int"))
        .where("first_word < end_word")
        .drop("room")
    )


def _split_words_with_spaces(text: Column) -> Column:
    return regexp_extract_all(text, lit(f"{WORD}{SPACE}*"), 0)


def _extract_piece_text(piece: Column) -> Column:
    words = F.slice("words", piece.first_word + 1, piece.end_word - piece.first_word)
    return array_join(words, "")


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for ``docs``. Only outputs that include text require a corpus join."""

    docs: DataFrame
    packed: DataFrame
    targets: DataFrame
    pieces: DataFrame

    def report(self) -> DataFrame:
        """Return each row's ``size``, source size and target, and words sampled (``taken``)."""
        keys = [*_ROW_KEY, "offset"]
        sampled = self.pieces.groupBy(*keys).agg(
            expr("sum(end_word - first_word) AS taken")
        )
        rows = salted_join(self.packed, self.targets, ["origin"], keys).join(
            sampled, keys, "left"
        )
        return rows.select("doc_id", "size", "source_size", "target", "taken").fillna(
            {"taken": 0}
        )

    def documents(self) -> DataFrame:
        """Return one row per sampled document and pass, with the schema of ``docs``.

        For partially sampled documents, ``text`` and ``n_chars`` cover only the sampled words.
        """
        is_whole = col("n_taken") == col("size")
        passes = self.pieces.groupBy(*_ROW_KEY, "offset", "size", "pass_no").agg(
            sort_array(collect_list(struct("first_word", "end_word"))).alias("pieces"),
            expr("sum(end_word - first_word) AS n_taken"),
        )
        rows = self._with_rows(
            passes, when(~is_whole, _split_words_with_spaces(col("row.text")))
        )
        partial_text = array_join(transform("pieces", _extract_piece_text), "")
        rows = rows.withColumn(
            "text", when(is_whole, col("row.text")).otherwise(partial_text)
        )
        overrides = {"text": col("text"), "n_chars": length("text")}
        return rows.select(
            *(
                overrides.get(name, col("row")[name]).cast(dtype).alias(name)
                for name, dtype in self.docs.dtypes
            )
        )

    def blocks(self, separator: str = "\n\n") -> DataFrame:
        """Return the ``text``, ``source`` and ``doc_ids`` for each ``shard`` and ``slot``."""
        piece = struct("shard", "slot", "offset", "first_word", "end_word")
        doc_pieces = self.pieces.groupBy(*_ROW_KEY).agg(
            collect_list(piece).alias("pieces")
        )
        rows = self._with_rows(doc_pieces, _split_words_with_spaces(col("row.text")))
        with_text = transform(
            "pieces", lambda piece: piece.withField("text", _extract_piece_text(piece))
        )
        return (
            rows.select("row.doc_id", "row.source", inline(with_text))
            .groupBy("shard", "slot", "source")
            .agg(
                sort_array(collect_list(struct("offset", "doc_id", "text"))).alias(
                    "parts"
                )
            )
            .select(
                *("shard", "slot", "source"),
                col("parts.doc_id").alias("doc_ids"),
                array_join("parts.text", separator).alias("text"),
            )
        )

    def _with_rows(self, doc_pieces: DataFrame, words: Column) -> DataFrame:
        rows = self.docs.select(*_row_key(), struct("*").alias("row")).dropDuplicates(
            _ROW_KEY
        )
        return with_columns_evaluated_once(doc_pieces.join(rows, _ROW_KEY), words=words)


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> Mixture:
    """Plan a mixture that meets each source's target to the nearest word.

    ``docs`` must have ``doc_id``, ``text`` and ``source``; other columns are passed through. Null
    text counts as zero words, and documents without words are never sampled. Null is treated as a
    regular source. Duplicate rows and rows with a null id count as separate documents. Empty input
    produces an empty mixture.
    """
    size = coalesce(regexp_count("text", lit(WORD)), lit(0)).cast("long")
    source_key = _source_join_key(col("source"))
    doc_sizes = materialize(
        docs.select(
            *_row_key(), "doc_id", source_key.alias("origin"), size.alias("size")
        )
    )
    targets = _compute_targets(doc_sizes, config)
    packed = materialize(
        with_running(doc_sizes, ["origin"], _ROW_KEY, offset=sum_before(col("size")))
    )
    slots = _assign_blocks_to_slots(
        _allocate_shard_slots(_compute_quotas(targets, config.block_words), config),
        config,
    )
    return Mixture(docs, packed, targets, _pieces(packed, slots, config.block_words))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a mixture 1.5 times the size of the corpus."""
    return mix_sources(read_table(spark, data_dir, "documents")).report()

"""Write accepted and rejected rows to separate partitions in a single pass."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

_ACCEPTED = "accepted"


class CountMismatchError(RuntimeError):
    """Raised when rows are lost or duplicated between the stages of a job."""


def require_equal_counts(**counts: int) -> None:
    if len(set(counts.values())) > 1:
        raise CountMismatchError(f"these counts should be equal: {counts}")


def write_by_outcome(validated_df: DataFrame, path: str) -> DataFrame:
    """Write a new table partitioned by outcome and read it back.

    ``outcome=accepted`` contains the rows with no ``reject_reason``. The other partitions, one per
    reason, form the quarantine. Filters on the reason benefit from partition pruning.
    """
    outcome = coalesce("reject_reason", lit(_ACCEPTED))
    output_df = validated_df.withColumn("outcome", outcome).drop("reject_reason")
    output_df.write.partitionBy("outcome").parquet(path)
    written_df = output_df.sparkSession.read.schema(output_df.schema).parquet(path)
    reason = when(col("outcome") != _ACCEPTED, col("outcome"))
    return written_df.withColumn("reject_reason", reason).drop("outcome")

"""Dictionary encoding of user agent, browser and OS strings as numeric indexes.

Labels are ranked as in MLlib's ``StringIndexer``. The dictionaries are stored as tables because
``StringIndexer`` keeps every label in one process's memory and user agents are nearly unique.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from gatehouse.functions.fields import browser_name, os_name
from gatehouse.operators.labels import LabelLookup, count_labels
from gatehouse.operators.ordered import count_before, with_running
from gatehouse.schemas import LONG, STRING, build_schema
from gatehouse.scratch import materialize, create_scratch_folder
from gatehouse.sources.tables import read_log

DICTIONARY_SCHEMA = build_schema(
    feature=STRING, label=STRING, label_index=LONG, n_rows=LONG
)
TEXT_FIELDS = ("user_agent_string", "browser_and_version", "os_and_version")
INDEX_COLUMNS = {
    "user_agent_string": "user_agent_index",
    "browser_and_version": "browser_version_index",
    "browser_name": "browser_name_index",
    "os_name": "os_name_index",
}


def _features() -> dict[str, Column]:
    return {
        "user_agent_string": col("user_agent_string"),
        "browser_and_version": col("browser_and_version"),
        "browser_name": browser_name(),
        "os_name": os_name(),
    }


def fit_dictionaries(records: DataFrame, path: str) -> DataFrame:
    """Index each feature's labels from 0, most frequent first, and save them to a new path."""
    counts = materialize(count_labels(records, _features())).withColumn(
        "rarity", -col("n_rows")
    )
    indexed = with_running(
        counts, ["feature"], ["rarity", "label"], label_index=count_before()
    )
    indexed.select(*DICTIONARY_SCHEMA.names).write.parquet(path)
    return load_dictionaries(records.sparkSession, path)


def load_dictionaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DICTIONARY_SCHEMA).parquet(path)


class CategoryEncoder:
    """Applies saved dictionaries. Null and unseen labels map to the feature's label count."""

    def __init__(self, dictionaries: DataFrame):
        self._lookup = LabelLookup(dictionaries, "label_index")

    def encode(self, records: DataFrame, *id_cols: str) -> DataFrame:
        """Return ``id_cols``, the four indexes, and ``n_unknown``, the unmatched label count."""
        joined = self._lookup.attach(records, _features(), spread_by=id_cols)
        raw_indexes = {
            feature: col(f"{feature}_label_index") for feature in INDEX_COLUMNS
        }
        indexes = (
            coalesce(raw_indexes[feature], lit(self._lookup.n_labels(feature))).alias(
                name
            )
            for feature, name in INDEX_COLUMNS.items()
        )
        n_unknown = sum(index.isNull().cast("int") for index in raw_indexes.values())
        return joined.select(*id_cols, *indexes, n_unknown.alias("n_unknown"))


def category_index_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit dictionaries on the archived log, save them and return the saved table.

    Saving them lets later batches and the live stream use the indexes that a model was trained
    on. Labels are matched exactly, and frequency ties are broken by UTF-8 byte order.
    """
    path = f"{output_dir or create_scratch_folder(spark)}/dictionaries"
    return fit_dictionaries(read_log(spark, data_dir), path)


def category_index_apply(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the four categorical features of every log row as indexes for modelling.

    The features are the user agent string, the browser with its version, the browser name and
    the OS name. Two rows share an index if and only if they share the label.
    """
    encoder = CategoryEncoder(category_index_fit(spark, data_dir, output_dir))
    return encoder.encode(read_log(spark, data_dir), "row_index").drop("n_unknown")

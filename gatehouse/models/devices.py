"""Impute missing device types from the user agent, browser and OS strings."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    isnotnull,
    lit,
    log1p,
    lower,
    min_by,
    regexp_extract_all,
    size,
    sort_array,
    struct,
)

from gatehouse.functions.aggregates import most_frequent
from gatehouse.models.training import HELD_OUT_FROM, is_held_out, report_metrics
from gatehouse.operators.log_rows import with_login_time
from gatehouse.operators.skew import salted_join
from gatehouse.scratch import materialize, create_scratch_folder, write_and_read
from gatehouse.sources.tables import read_log

CLIENT_FIELDS = ("user_agent_string", "browser_and_version", "os_and_version")

# Additive smoothing: the pseudocount for every (word, device type) pair.
SMOOTHING = 0.01


def _words() -> Column:
    """Tokenize the client fields, dropping numbers because they change with each release."""
    client_text = lower(concat_ws(" ", *CLIENT_FIELDS))
    words = regexp_extract_all(client_text, lit(r"\p{L}+"), 0)
    return sort_array(array_distinct(words)).alias("words")


def _predict_naive_bayes(examples: DataFrame, clients: DataFrame) -> DataFrame:
    """Predict ``likeliest_type`` per set of ``words`` with naive Bayes, ignoring unseen words."""
    word = explode("words").alias("word")
    class_counts = examples.groupBy("device_type").agg(
        F.sum("weight").alias("n_of_type")
    )
    by_word = examples.select("*", word).groupBy("word", "device_type")
    word_counts = materialize(by_word.agg(F.sum("weight").alias("n")))
    word_counts = salted_join(word_counts, class_counts, ["device_type"], ["word"])
    matched = salted_join(
        clients.select("words", word), word_counts, ["word"], ["words"]
    )
    n_known = size(collect_set("word").over(Window.partitionBy("words")))
    base_score = F.log("n_of_type") - n_known * F.log(col("n_of_type") / SMOOTHING + 2)
    scored = (
        matched.withColumn("base", base_score)
        .groupBy("words", "device_type")
        .agg(
            F.round(F.max("base") + F.sum(log1p(col("n") / SMOOTHING)), 6).alias(
                "score"
            )
        )
    )
    best_type = min_by("device_type", struct(-col("score"), "device_type"))
    return scored.groupBy("words").agg(best_type.alias("likeliest_type"))


def _predict_types(
    training: DataFrame, inference_rows: DataFrame, model_path: str
) -> DataFrame:
    """Predict the mode of an exact word-set match, else use naive Bayes, else the global mode.

    The model is a table of counts, so it supports any number of device types.
    """
    client_counts = training.groupBy("device_type", *CLIENT_FIELDS).count()
    examples = client_counts.groupBy("device_type", _words()).agg(
        F.sum("count").alias("weight")
    )
    examples = write_and_read(examples, model_path)
    mode_type = most_frequent(col("device_type"), col("weight"))
    class_counts = examples.groupBy("device_type").agg(F.sum("weight").alias("weight"))
    global_mode = lit(class_counts.agg(mode_type).first()[0])

    rows = materialize(inference_rows.select("row_index", "device_type", _words()))
    mode_by_words = examples.groupBy("words").agg(mode_type.alias("usual_type"))
    clients = materialize(
        rows.select("words").distinct().join(mode_by_words, "words", "left")
    )
    bayes_predictions = _predict_naive_bayes(
        examples, clients.where("usual_type IS NULL")
    )
    predicted = coalesce("usual_type", "likeliest_type", global_mode).alias(
        "predicted_type"
    )
    client_types = clients.join(bayes_predictions, "words", "left").select(
        "words", predicted
    )
    return salted_join(rows, client_types, ["words"], ["row_index"])


def impute_devices(
    log: DataFrame, folder: str, held_out_from: date = HELD_OUT_FROM
) -> DataFrame:
    """Train on labelled pre-cutoff rows, and predict a device type for all other rows."""
    rows = with_login_time(log)
    is_training = isnotnull("device_type") & (~is_held_out(held_out_from)).eqNullSafe(
        True
    )
    predicted = _predict_types(
        rows.where(is_training), rows.where(~is_training), f"{folder}/model"
    )
    filled_type = coalesce("device_type", "predicted_type").alias("filled_type")
    imputed = predicted.select(
        "row_index", "device_type", "predicted_type", filled_type
    )
    imputed = write_and_read(imputed, f"{folder}/types")
    is_correct = col("device_type") == col("predicted_type")
    accuracy = avg(is_correct.cast("int")).alias("accuracy")
    report_metrics(imputed.agg(count("device_type").alias("n_known"), accuracy), folder)
    return imputed


def device_type_imputation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a device type for every row outside the training set, preserving known types.

    Without imputation, per-device reports would drop rows with a missing type. Predictions depend
    only on the user agent, browser and OS strings.
    """
    return impute_devices(
        read_log(spark, data_dir), output_dir or create_scratch_folder(spark)
    )

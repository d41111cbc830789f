"""Predict which order items will be received after their due date."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    log10,
    right,
    when,
)

from ordermill.functions.values import is_date, zero_if_null, nullify_placeholder_date
from ordermill.model import (
    GOODS_RECEIPT,
    HEADERS,
    HISTORY,
    ITEM_KEY,
    ITEMS,
    SCHEDULE,
    SHIPPING,
)
from ordermill.operators.skew import spread_join
from ordermill.sources.tables import read_mirror
from ordermill.storage import stage

# The movement type of a goods receipt, as opposed to its reversal.
RECEIPT_MOVEMENT = "101"
# Order numbers ending in these digits form the test set, so no order spans both train and test.
TEST_DIGITS = ("0", "1", "2")

# All features are known at order time. Feature hashing bounds the model size regardless of cardinality.
CATEGORICAL_FEATURES = ("vsbed", "lprio", "bsart", "reswk")
NUMERIC_FEATURES = (
    "lead_weeks",
    "lead_unknown",
    "transit_weeks",
    "transit_unknown",
    "log_quantity",
)
HASHED_FEATURES = 1 << 14
# L2 penalty, divided by the training row count: it regularizes rare categories and weakens as the data grows.
PENALTY_ROWS = 2.0
# Cap durations at a few weeks, after which more time no longer helps. Over a year is a data entry error.
AMPLE_DAYS, PLAUSIBLE_DAYS = 28, 365


def late_receipt_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a late receipt for every item that has a due date.

    A logistic regression is fitted on the ``train`` items. ``test`` items have been received but are
    held out; ``open`` items have not been received yet.
    """
    examples = stage(_build_examples(spark, data_dir))
    is_training = col("data_split") == "train"
    train_count, late_count = (
        examples.filter(is_training).agg(count("*"), count_if("is_late")).first()
    )
    if 0 < late_count < train_count:
        hasher = FeatureHasher(
            inputCols=[*CATEGORICAL_FEATURES, *NUMERIC_FEATURES],
            outputCol="features",
            numFeatures=HASHED_FEATURES,
        )
        examples = hasher.transform(examples).withColumn(
            "label", col("is_late").cast("double")
        )
        estimator = LogisticRegression(
            regParam=PENALTY_ROWS / train_count,
            standardization=False,
            maxIter=40,
            tol=1e-4,
        )
        examples = estimator.fit(examples.filter(is_training)).transform(examples)
        probability = vector_to_array(col("probability"))[1]
    else:
        # The training set has fewer than two classes, so fall back to the Laplace-smoothed base rate.
        probability = lit((late_count + 1) / (train_count + 2))
    return examples.select(
        *ITEM_KEY, "data_split", "is_late", probability.alias("late_probability")
    )


def _build_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    due_dates = (
        read_mirror(spark, data_dir, SCHEDULE)
        .groupBy(ITEM_KEY)
        .agg(F.min(nullify_placeholder_date(col("eindt"))).alias("due_day"))
        .filter(col("due_day").isNotNull())
    )
    posting_date = when(is_date(col("budat")), col("budat").try_cast("date"))
    receipt_dates = (
        read_mirror(spark, data_dir, HISTORY, "bwart", "budat")
        .filter((col("vgabe") == GOODS_RECEIPT) & (col("bwart") == RECEIPT_MOVEMENT))
        .groupBy(ITEM_KEY)
        .agg(F.min(nullify_placeholder_date(posting_date)).alias("receipt_day"))
    )
    headers = read_mirror(spark, data_dir, HEADERS, "bsart", "reswk").drop("aedat")
    is_late = col("receipt_day") > col("due_day")
    is_holdout = right("ebeln", lit(1)).isin(*TEST_DIGITS)
    return (
        spread_join(
            read_mirror(spark, data_dir, ITEMS), headers, ["ebeln"], "left", by=ITEM_KEY
        )
        .join(due_dates, ITEM_KEY)
        .join(receipt_dates, ITEM_KEY, "left")
        .join(
            read_mirror(spark, data_dir, SHIPPING, "vsbed", "lprio", "plifz"),
            ITEM_KEY,
            "left",
        )
        .select(
            *ITEM_KEY,
            when(is_late.isNull(), "open")
            .when(is_holdout, "test")
            .otherwise("train")
            .alias("data_split"),
            is_late.alias("is_late"),
            *CATEGORICAL_FEATURES,
            *_duration_features("lead", datediff("due_day", "bedat")),
            *_duration_features("transit", col("plifz").try_cast("int")),
            log10(F.abs(zero_if_null("menge")) + 1).alias("log_quantity"),
        )
    )


def _duration_features(prefix: str, days: Column) -> list[Column]:
    valid_days = when(days.between(-PLAUSIBLE_DAYS, PLAUSIBLE_DAYS), days)
    weeks = least(greatest(valid_days, lit(0)), lit(AMPLE_DAYS)) / 7
    return [
        weeks.alias(f"{prefix}_weeks"),
        valid_days.isNull().cast("double").alias(f"{prefix}_unknown"),
    ]

"""Validate approximate aggregations against exact values, and models against held-out ground truth."""

import math
import random
import shutil

import pytest
from pyspark.sql.functions import explode, lit, try_mod

from ordermill.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR
from ordermill.operators.sketches import estimate_distinct
from ordermill.plans.feed import anomalies, fields, volume
from ordermill.plans.supply.lateness import late_receipt_model
from ordermill.reference_sql import reference_sql
from tests.support.builders import (
    QUALIFYING_IMAGES,
    at,
    append_to_feed,
    envelope,
    feed_row,
    image,
    write_data_dir,
)
from tests.support.compare import run_sql
from tests.support.unruly import write_fuzz_data


@pytest.fixture(scope="module", params=["sample", "unruly"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.01")
    return write_fuzz_data(tmp_path_factory.mktemp("estimates"))[0]


def pair_with_exact(estimates_df, query_name, data_dir):
    """Pair each estimated row with its exact value. Both results must have the same keys in their first two columns."""
    exact_by_key = {
        (a, b): value
        for a, b, value in zip(
            *run_sql(reference_sql(query_name), data_dir).to_pydict().values()
        )
    }
    rows = estimates_df.collect()
    assert sorted(row[:2] for row in rows) == sorted(exact_by_key)
    return [(row, exact_by_key[row[:2]]) for row in rows]


def about(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_changed_orders_within_tolerance(spark, data_dir):
    for row, exact in pair_with_exact(
        volume.approx_changed_orders(spark, data_dir), "exact_changed_orders", data_dir
    ):
        assert row.approx_orders == about(exact)


def test_approx_field_cardinality_within_tolerance(spark, data_dir):
    for row, exact in pair_with_exact(
        fields.approx_field_cardinality(spark, data_dir),
        "exact_field_cardinality",
        data_dir,
    ):
        assert (row.approx_distinct, row.is_constant) == (about(exact), exact <= 1)


def test_approx_replication_lag_within_tolerance(spark, data_dir):
    for row, lags in pair_with_exact(
        volume.approx_replication_lag(spark, data_dir),
        "sorted_replication_lags",
        data_dir,
    ):
        assert (row.changes, row.max_lag_ms) == (len(lags), lags[-1])
        for quantile, estimate in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            min_rank = math.floor((quantile - 0.005) * len(lags))
            max_rank = math.ceil((quantile + 0.005) * len(lags))
            assert lags[max(min_rank, 1) - 1] <= estimate <= lags[max_rank - 1]


def test_estimate_distinct_is_accurate_from_zero_to_high_cardinality(spark):
    cardinalities = [0, 1, 2, 40, 1_000, 16_000, 50_000, 300_000]
    df = spark.range(max(cardinalities)).withColumn("size", explode(lit(cardinalities)))
    for row in estimate_distinct(
        df, ["size"], try_mod("id", "size").cast("string")
    ).collect():
        assert (row.approx_distinct, row.is_constant) == (
            about(row["size"]),
            row["size"] <= 1,
        )


def test_late_receipt_model_meets_auc_threshold_on_test_split(spark, data_root):
    scores = late_receipt_model(spark, str(data_root / "sf0.1")).toArrow().to_pandas()
    assert scores.late_probability.between(0, 1).all()
    assert (scores.is_late.isna() == (scores.data_split == "open")).all()
    test_scores = scores[scores.data_split == "test"]
    assert test_scores.ebeln.str[-1].isin(list("012")).all()
    is_late = test_scores.is_late.astype(bool)
    concordant_pairs = (
        test_scores.late_probability.rank()[is_late].sum()
        - is_late.sum() * (is_late.sum() + 1) / 2
    )
    assert concordant_pairs / (is_late.sum() * (~is_late).sum()) >= 0.70


def test_late_receipt_model_returns_default_score_without_training_data(
    spark, tmp_path
):
    data_dir = write_data_dir(
        tmp_path, {table: [image(table)] for table in QUALIFYING_IMAGES}
    )
    (row,) = late_receipt_model(spark, data_dir).collect()
    assert (row.data_split, row.is_late, row.late_probability) == ("open", None, 0.5)


def test_detects_and_classifies_injected_anomalies(spark, tmp_path):
    rng, rows = random.Random(2), []
    outage_hour = 2 * 24 + 10
    stall_hour = 8 * 24 + 14
    mass_change_hour = 10 * 24 + 2
    for hour in range(21 * SECONDS_PER_DAY // SECONDS_PER_HOUR):
        baseline = (50 if 8 <= hour % 24 < 18 else 5) * (
            0.3 if hour // 24 % 7 >= 5 else 1
        )
        for _ in range(
            {outage_hour: 0, mass_change_hour: 150}.get(
                hour, round(rng.gauss(baseline, math.sqrt(baseline)))
            )
        ):
            commit_seconds = hour * SECONDS_PER_HOUR + rng.randrange(SECONDS_PER_HOUR)
            message = envelope(
                image("EKKO"),
                timestamp=at(commit_seconds).strftime("%Y-%m-%dT%H:%M:%S.000"),
            )
            arrival_seconds = (
                (stall_hour + 2) * SECONDS_PER_HOUR
                if hour in (stall_hour, stall_hour + 1)
                else commit_seconds
            )
            rows.append(feed_row(message, len(rows), arrival_seconds))
    hourly_df = anomalies.feed_volume_anomalies(
        spark, write_data_dir(tmp_path, change_feed=rows)
    )
    flagged = hourly_df.where("is_anomaly AND src_table = 'EKKO'").toArrow().to_pydict()
    assert dict(zip(flagged["hour_start"], flagged["anomaly"])) == {
        at(outage_hour * SECONDS_PER_HOUR): "outage",
        at(stall_hour * SECONDS_PER_HOUR): "stall",
        at((stall_hour + 1) * SECONDS_PER_HOUR): "stall",
        at((stall_hour + 2) * SECONDS_PER_HOUR): "catch_up",
        at(mass_change_hour * SECONDS_PER_HOUR): "mass_change",
    }


def flagged_hours(spark, data_dir):
    flagged = (
        anomalies.feed_volume_anomalies(spark, str(data_dir))
        .where("is_anomaly")
        .toArrow()
        .to_pydict()
    )
    return dict(
        zip(zip(flagged["src_table"], flagged["hour_start"]), flagged["anomaly"])
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_detects_sample_feed_anomalies_regardless_of_timestamp_outliers(
    spark, data_root, tmp_path, size
):
    flags = flagged_hours(spark, data_root / size)
    overall_flags = {
        hour: anomaly for (table, hour), anomaly in flags.items() if table == "ALL"
    }
    strong_anomalies = {
        at(3 * SECONDS_PER_DAY + 10 * SECONDS_PER_HOUR): "stall",
        at(8 * SECONDS_PER_DAY + 2 * SECONDS_PER_HOUR): "mass_change",
    }
    # The smaller feed has many empty hours by chance, so these two are only detectable in the larger feed.
    weak_anomalies = {
        at(3 * SECONDS_PER_DAY + 11 * SECONDS_PER_HOUR): "catch_up",
        at(10 * SECONDS_PER_DAY + 14 * SECONDS_PER_HOUR): "outage",
    }
    assert overall_flags == (
        strong_anomalies | weak_anomalies if size == "sf0.1" else strong_anomalies
    )

    data_dir = write_data_dir(tmp_path)
    shutil.copy(
        data_root / size / "change_feed.parquet", tmp_path / "change_feed.parquet"
    )
    append_to_feed(
        data_dir,
        [
            feed_row(
                envelope(image("EKKO")), days, days * SECONDS_PER_DAY, partition=99
            )
            for days in (-60, 9_000)
        ],
    )
    assert flagged_hours(spark, data_dir) == flags

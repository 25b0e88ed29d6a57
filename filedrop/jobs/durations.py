"""Transfer duration statistics for setting timeouts and delivery SLAs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filedrop.jobs.attempts import deduplicate_attempts
from filedrop.operators.skew import join_summary

MIN_ATTEMPTS_TO_FIT = 10

_COMPLETED_TRANSFER_FILTER = "status = 'done' AND endpoint_id IS NOT NULL"


def duration_quantiles(transfer_log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute approximate p50, p95 and p99 durations in milliseconds per endpoint and operation.

    Quantiles come from mergeable, bounded-size sketches with a rank error of ``1 / accuracy``.
    """
    duration_sql = "(ended_at - started_at) DIV INTERVAL '0.001' SECOND AS ms"
    attempts = deduplicate_attempts(
        transfer_log.where(f"{_COMPLETED_TRANSFER_FILTER} AND ended_at >= started_at"),
        "endpoint_id",
        "op",
        duration_sql,
    )
    summaries = attempts.groupBy("endpoint_id", "op").agg(
        F.count("*").alias("n_attempts"),
        F.max("ms").alias("max_ms"),
        F.percentile_approx("ms", [0.5, 0.95, 0.99], accuracy).alias("quantiles"),
    )
    return summaries.selectExpr(
        "*",
        "quantiles[0] AS p50_ms",
        "quantiles[1] AS p95_ms",
        "quantiles[2] AS p99_ms",
    ).drop("quantiles")


def fit_duration_model(transfer_log: DataFrame) -> DataFrame:
    """Fit the least-squares regression ``overhead_seconds + seconds_per_gb * gigabytes`` per endpoint.

    Endpoints with too few attempts or only one distinct size get nulls. Residuals are computed in a
    second pass, because deriving them from sums causes catastrophic cancellation when the fit is good.
    """
    duration_sql = "double((ended_at - started_at) DIV INTERVAL '0.000001' SECOND) / 1e6 AS seconds"
    valid_attempts = transfer_log.where(
        f"{_COMPLETED_TRANSFER_FILTER} AND bytes >= 0 AND ended_at > started_at"
    )
    attempts = deduplicate_attempts(
        valid_attempts, "endpoint_id", "bytes / 1e9 AS gigabytes", duration_sql
    )
    can_fit = f"count(*) >= {MIN_ATTEMPTS_TO_FIT} AND min(gigabytes) < max(gigabytes)"
    coefficients = attempts.groupBy("endpoint_id").agg(
        F.expr("count(*) AS n_attempts"),
        F.expr(
            f"IF({can_fit}, regr_intercept(seconds, gigabytes), NULL) AS overhead_seconds"
        ),
        F.expr(
            f"IF({can_fit}, regr_slope(seconds, gigabytes), NULL) AS seconds_per_gb"
        ),
    )
    rmse_sql = "sqrt(avg(pow(seconds - overhead_seconds - seconds_per_gb * gigabytes, 2))) AS rmse_seconds"
    return (
        join_summary(attempts, coefficients, ["endpoint_id"])
        .groupBy(*coefficients.columns)
        .agg(F.expr(rmse_sql))
    )

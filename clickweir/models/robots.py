"""Unsupervised detection of crawlers and ad-clicking robots.

The baseline is the median and spread of each feature across all users. Both are estimated from quantiles, so they are
robust to the outliers being detected. The features describe behaviour within sessions rather than volume, so a shared
account with many ordinary sessions does not look like a robot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.measures import count_event_type
from clickweir.functions.times import MINUTE, time_bucket_index
from clickweir.operators.conform import filter_not_null, parse_event_times
from clickweir.schemas import SESSION_KEYS
from clickweir.workspace import Workspace

# Users at least this many standard deviations above the baseline are flagged.
FLAG_DEVIATIONS = 4.0

# Event count at which a user's scores get half weight, so that a few quick clicks cannot trigger a flag.
EVIDENCE_EVENTS = 10

# The median and the quantiles one standard deviation either side of it, and the minimum spread for any feature.
_QUANTILES = (0.1587, 0.5, 0.8413)
_MIN_SPREAD = 0.05

_FEATURE_COLUMNS = ("pace", "haste", "ad_appetite")


def score_users(events: DataFrame) -> DataFrame:
    """Return one row per known user with their behaviour metrics, robot scores and ``verdict``.

    ``crawler_score`` is high for many events per minute with short reported durations. ``ad_robot_score`` is high when
    the ad click share is also unusually high. Both are in standard deviations above the baseline. ``score`` maps the
    greater to between 0 and 1, crossing 0.5 where ``verdict`` changes from ``human`` to ``crawler`` or ``ad_robot``.
    """
    users = Workspace(events.sparkSession, "robots").store(_build_user_features(events))
    quantiles = dict(
        zip(
            _FEATURE_COLUMNS,
            users.approxQuantile(
                list(_FEATURE_COLUMNS), list(_QUANTILES), relativeError=1e-4
            ),
        )
    )

    def robust_z_score(feature: str) -> Column:
        low, median, high = quantiles[feature] or (0.0, 0.0, 0.0)
        return F.coalesce(
            (F.col(feature) - median) / max((high - low) / 2, _MIN_SPREAD), F.lit(0.0)
        )

    evidence_weight = F.col("event_count") / (F.col("event_count") + EVIDENCE_EVENTS)
    event_rate_z, short_duration_z, ad_share_z = map(robust_z_score, _FEATURE_COLUMNS)
    crawler_score = F.col("crawler_score")
    ad_robot_score = F.col("ad_robot_score")
    max_score = F.greatest(crawler_score, ad_robot_score)
    # Once a user is flagged, half the threshold is enough to classify them as an ad robot.
    verdict = F.when(max_score < FLAG_DEVIATIONS, "human").when(
        ad_robot_score >= FLAG_DEVIATIONS / 2, "ad_robot"
    )
    return (
        users.withColumn(
            "crawler_score", evidence_weight * (event_rate_z + short_duration_z) / 2
        )
        .withColumn(
            "ad_robot_score",
            evidence_weight
            * F.least(
                ad_share_z,
                (ad_share_z + F.greatest(event_rate_z, short_duration_z)) / 2,
            ),
        )
        .withColumn("score", 1 / (1 + F.exp(FLAG_DEVIATIONS - max_score)))
        .withColumn("verdict", verdict.otherwise("crawler"))
        .drop(*_FEATURE_COLUMNS)
    )


def _build_user_features(events: DataFrame) -> DataFrame:
    duration = F.col("session_duration")
    log_duration = F.when(duration >= 0, F.log1p(duration))
    # Events without a session or a timestamp cannot be bucketed, so they are excluded from the event rate.
    has_session_and_time = F.col("session_id").isNotNull() & F.col("minute").isNotNull()
    return (
        parse_event_times(filter_not_null(events, "user_id"))
        .groupBy(*SESSION_KEYS, time_bucket_index("event_time", MINUTE).alias("minute"))
        .agg(
            F.count("*").alias("events"),
            count_event_type("ad_click").alias("ad_clicks"),
            F.sum(log_duration).alias("log_durations"),
            F.count(log_duration).alias("durations"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("events").alias("event_count"),
            F.avg(F.when(has_session_and_time, F.col("events"))).alias(
                "events_per_minute"
            ),
            F.expm1(F.try_divide(F.sum("log_durations"), F.sum("durations"))).alias(
                "typical_duration"
            ),
            (F.sum("ad_clicks") / F.sum("events")).alias("ad_click_share"),
        )
        .withColumn("pace", F.log("events_per_minute"))
        .withColumn("haste", -F.log1p("typical_duration"))
        .withColumn("ad_appetite", F.col("ad_click_share"))
    )

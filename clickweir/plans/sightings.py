"""The sighting count jobs, run over the stored feed and a copy of the stored counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.analytics.stored_outputs import reconcile_counts
from clickweir.ingest.profile import LATENESS_THRESHOLDS, profile_late_drops
from clickweir.jobs import live_views, sighting_counts
from clickweir.plans import sql_parts as sql
from clickweir.sinks.keyed_table import batch_id_of
from clickweir.sinks.merge_history import record_merges
from clickweir.sources.replay import DailyReplay, replay
from clickweir.sources.tables import read_table, table_path


def animal_counts_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream's counts per window and animal into a copy of the stored table, and return it."""
    source_path = table_path(data_dir, "animal_sightings")
    stored_counts = read_table(spark, data_dir, "animal_counts")
    return replay(
        spark,
        sighting_counts.upsert_sighting_counts,
        source_path,
        opening=stored_counts,
    ).read()


_STORED_COUNTS = f"(SELECT {sql.utc('event_time')} AS event_time, animal, total_count FROM animal_counts)"

_STORED_AND_SOURCE_COUNTS = f"""(
    SELECT coalesce(s.event_time, r.event_time) AS event_time, coalesce(s.animal, r.animal) AS animal,
        s.total_count AS stored_count, r.total_count AS source_count
    FROM {_STORED_COUNTS} s FULL JOIN {sql.SIGHTING_COUNTS} r
        ON s.event_time = r.event_time AND s.animal IS NOT DISTINCT FROM r.animal
)"""

UPSERTED_COUNTS_SQL = f"""
SELECT event_time, animal, coalesce(source_count, stored_count) AS total_count FROM {_STORED_AND_SOURCE_COUNTS}
"""


def animal_counts_additive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each micro-batch's counts to a copy of the stored table, and return it."""
    source_path = table_path(data_dir, "animal_sightings")
    stored_counts = read_table(spark, data_dir, "animal_counts")
    return replay(
        spark, sighting_counts.add_sighting_counts, source_path, opening=stored_counts
    ).read()


ADDITIVE_MERGE_SQL = f"""
SELECT event_time, animal, coalesce(source_count, 0) + coalesce(stored_count, 0) AS total_count
FROM {_STORED_AND_SOURCE_COUNTS}
"""


def animal_counts_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored counts against the source sightings, and return the mismatched keys."""
    stored_counts = read_table(spark, data_dir, "animal_counts")
    return reconcile_counts(
        stored_counts, read_table(spark, data_dir, "animal_sightings")
    )


COUNT_MISMATCHES_SQL = f"""
SELECT event_time, animal,
    CASE WHEN stored_count IS NULL THEN 'missing' WHEN source_count IS NULL THEN 'extra' ELSE 'different' END AS status,
    stored_count, source_count
FROM {_STORED_AND_SOURCE_COUNTS} WHERE stored_count IS DISTINCT FROM source_count
"""


def animal_counts_merge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the upsert in daily batches, and return each merge's insert and update counts and resulting table totals."""
    daily_replay = DailyReplay(read_table(spark, data_dir, "animal_sightings"))
    table = daily_replay.run(
        sighting_counts.upsert_sighting_counts,
        opening=read_table(spark, data_dir, "animal_counts"),
    )
    history = record_merges(table, "total_count").filter(
        F.col("merge_id") != sighting_counts.INITIAL_COUNTS
    )
    landed_date = daily_replay.date_of(batch_id_of(F.col("merge_id")))
    return history.select(
        landed_date.alias("landed_date"), *history.drop("version", "merge_id").columns
    )


MERGE_HISTORY_SQL = f"""
WITH dates AS (SELECT DISTINCT {sql.utc("landed_at")}::DATE AS merge_date FROM animal_sightings),
rows_so_far AS (
    SELECT merge_date, event_time, animal, landed_date FROM dates JOIN {sql.SIGHTINGS} ON landed_date <= merge_date
    UNION ALL BY NAME
    SELECT *, unnest((SELECT list(merge_date) FROM dates)) AS merge_date FROM {_STORED_COUNTS}
),
table_after AS (
    SELECT merge_date, event_time, animal, bool_or(landed_date = merge_date) AS in_batch,
        bool_or(total_count IS NOT NULL OR landed_date < merge_date) AS there_before,
        coalesce(nullif(count(landed_date), 0), max(total_count)) AS value
    FROM rows_so_far GROUP BY merge_date, event_time, animal
)
SELECT merge_date AS landed_date, count(*) FILTER (in_batch AND NOT there_before) AS inserted_keys,
    count(*) FILTER (in_batch AND there_before) AS updated_keys, count(value) AS table_rows,
    coalesce(sum(value), 0)::BIGINT AS table_total
FROM dates LEFT JOIN table_after USING (merge_date) GROUP BY merge_date
"""


def watermarked_animal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sightings in daily batches with a watermark, and return the windows that were finalized and emitted."""
    return DailyReplay(read_table(spark, data_dir, "animal_sightings")).run(
        sighting_counts.append_closed_windows
    )


CLOSED_WINDOW_COUNTS_SQL = f"""
WITH cutoffs AS (
    SELECT landed_date,
        max(max(seen_at)) OVER (ORDER BY landed_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 10 MINUTE AS cutoff_before,
        max(max(seen_at)) OVER () - INTERVAL 10 MINUTE AS last_cutoff
    FROM {sql.SIGHTINGS} GROUP BY landed_date
)
SELECT event_time, animal, count(*) AS total_count
FROM {sql.SIGHTINGS} JOIN cutoffs USING (landed_date)
WHERE event_time + INTERVAL 10 MINUTE <= last_cutoff
    AND (cutoff_before IS NULL OR event_time + INTERVAL 10 MINUTE > cutoff_before)
GROUP BY event_time, animal
"""


def lateness_limit_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late sightings that would be dropped at watermark delays from 10 minutes to three days."""
    return profile_late_drops(read_table(spark, data_dir, "animal_sightings"))


LATENESS_LOSSES_SQL = f"""
SELECT limit_seconds, count(*) AS sighting_count,
    count(*) FILTER (event_time + INTERVAL 10 MINUTE <= clock - to_seconds(limit_seconds)) AS dropped_count,
    dropped_count / sighting_count AS dropped_share
FROM (
    SELECT *, unnest({list(LATENESS_THRESHOLDS)}::BIGINT[]) AS limit_seconds,
        (SELECT max(seen_at) FROM {sql.SIGHTINGS} earlier WHERE earlier.landed_date < s.landed_date) AS clock
    FROM {sql.SIGHTINGS} s
)
GROUP BY limit_seconds
"""


def animal_count_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the window counts and roll them up to hours and days, with each period's peak window."""
    return replay(
        spark,
        live_views.sighting_rollups().refresh,
        table_path(data_dir, "animal_sightings"),
    )


COUNT_ROLLUPS_SQL = " UNION ALL ".join(f"""
    SELECT '{grain}' AS grain, date_trunc('{grain}', event_time)::TIMESTAMP AS period_start, animal,
        sum(c.total_count)::BIGINT AS total_count, count(*) AS active_windows, max(c.total_count) AS peak_count,
        first(event_time ORDER BY c.total_count DESC, event_time) AS peak_start
    FROM {sql.SIGHTING_COUNTS} c GROUP BY period_start, animal
    """ for grain in ("hour", "day"))

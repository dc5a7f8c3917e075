"""Identity resolution: group user ids that are linked by shared sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.operators.components import connected_components
from clickweir.operators.conform import filter_not_null
from clickweir.operators.hot_keys import with_group_totals
from clickweir.schemas import SESSION_KEYS
from clickweir.workspace import Workspace


def group_linked_users(events: DataFrame) -> DataFrame:
    """Assign each non-null user to the group of users transitively linked to them by shared session ids.

    Each group is identified by its minimum user id and includes its user and event counts. Users in a session are
    linked to the session's minimum user id rather than pairwise, so the edge count stays linear in the input size.
    """
    session_users = (
        filter_not_null(events, *SESSION_KEYS).select(*SESSION_KEYS).distinct()
    )
    edges = with_group_totals(
        session_users, ["session_id"], F.min("user_id").alias("anchor")
    ).select("user_id", "anchor")
    components = connected_components(edges).withColumnRenamed("node", "user_id")
    users = Workspace(events.sparkSession, "identity").store(
        filter_not_null(events, "user_id")
        .groupBy("user_id")
        .agg(F.count("*").alias("events"))
        .join(components, "user_id", "left")
        .select(
            "user_id", F.coalesce("component", "user_id").alias("group_id"), "events"
        )
    )
    group_events = F.sum("events").alias("group_events")
    return with_group_totals(
        users, ["group_id"], group_events, size="group_users"
    ).drop("events")

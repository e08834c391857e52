"""Session analytics: session facts, funnels, page transitions and user attribution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tonearm.functions.clock import SECOND_MS, elapsed_ms
from tonearm.operators.joins import lookup_join, union_all
from tonearm.operators.skew import Keys
from tonearm.operators.timelines import Direction, as_of_join, with_neighbour
from tonearm.plans.events import is_from_source, filter_not_null, union_by_source
from tonearm.schemas import PLAY_PAGE, SESSION_KEY

UPGRADE_PAGES = (PLAY_PAGE, "Advert", "Upgrade", "Confirm Upgrade")


def session_facts(
    logins: DataFrame, listens: DataFrame, page_views: DataFrame
) -> DataFrame:
    """Return one row per user and session with its time range, event counts and entry/exit pages."""
    events = union_by_source(logins=logins, listens=listens, page_views=page_views)
    sort_key = struct("ts", col("itemInSession").isNull(), "itemInSession", "page")
    view_sort_key = when(col("page").isNotNull(), sort_key)
    return (
        filter_not_null(events, *SESSION_KEY, "ts")
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count_if(is_from_source("logins")).alias("auth_count"),
            count_if(is_from_source("listens")).alias("listen_count"),
            count_if(is_from_source("page_views")).alias("page_view_count"),
            F.sum("duration").alias("listening_seconds"),
            F.min(view_sort_key)["page"].alias("entry_page"),
            F.max(view_sort_key)["page"].alias("exit_page"),
        )
    )


def durations_per_user(sessions: DataFrame) -> DataFrame:
    """Compute each user's session count and mean and maximum duration from `session_facts`."""
    duration_seconds = elapsed_ms("start_ts", "end_ts") / SECOND_MS
    return sessions.groupBy("userId").agg(
        count("*").alias("sessions"),
        avg(duration_seconds).alias("mean_session_seconds"),
        F.max(duration_seconds).alias("longest_session_seconds"),
    )


def funnel(page_views: DataFrame, pages: Sequence[str] = UPGRADE_PAGES) -> DataFrame:
    """Count the sessions and users that reach each funnel step.

    A session must view `pages` in order, with strictly increasing timestamps. Each step depends
    only on the earliest time the session reached the previous one, so a session's views are never
    collected or sorted.
    """
    views = filter_not_null(page_views, *SESSION_KEY, "ts")
    step_dfs: list[DataFrame] = []
    for page in pages:
        candidates = views.filter(col("page") == page).select(*SESSION_KEY, "ts")
        if step_dfs:
            candidates = lookup_join(candidates, step_dfs[-1], SESSION_KEY).filter(
                "ts > reached_ts"
            )
        step_dfs.append(
            candidates.groupBy(*SESSION_KEY).agg(F.min("ts").alias("reached_ts"))
        )

    steps = range(1, len(pages) + 1)
    # Counting `reached_ts` prevents column pruning, so the next step can reuse each step's shuffle.
    step_counts = [
        count(when(col("step") == step, col("reached_ts"))).alias(f"at_{step}")
        for step in steps
    ]
    per_user = (
        union_all(df.withColumn("step", lit(step)) for step, df in zip(steps, step_dfs))
        .groupBy("userId")
        .agg(*step_counts)
    )
    session_counts = {step: coalesce(F.sum(f"at_{step}"), lit(0)) for step in steps}
    session_counts[0] = lit(0)
    report = [
        struct(
            lit(step).alias("step"),
            lit(page).alias("page"),
            session_counts[step].alias("sessions"),
            count_if(col(f"at_{step}") > 0).alias("user_count"),
            try_divide(session_counts[step], session_counts[step - 1]).alias(
                "share_of_previous"
            ),
        )
        for step, page in zip(steps, pages)
    ]
    return per_user.agg(array(*report).alias("report")).select(inline("report"))


def page_transitions(page_views: DataFrame) -> DataFrame:
    """Compute the count, share and mean gap of page-to-page transitions within a session ID."""
    order_by = ["ts", "itemInSession", "page"]
    views = filter_not_null(page_views, "sessionId", "ts", "page").select(
        "sessionId", *order_by
    )
    view_pairs = with_neighbour(
        views, Keys.of(views, "sessionId"), order_by, Direction.FORWARD
    )
    transitions = (
        filter_not_null(view_pairs, "neighbour")
        .groupBy(col("page").alias("from_page"), col("neighbour.page").alias("to_page"))
        .agg(
            count("*").alias("transitions"),
            (avg(elapsed_ms("ts", "neighbour.ts")) / SECOND_MS).alias(
                "mean_gap_seconds"
            ),
        )
    )
    share = col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_page")
    )
    return transitions.select(
        "from_page", "to_page", "transitions", share.alias("share"), "mean_gap_seconds"
    )


def attribute_anonymous_views(page_views: DataFrame) -> DataFrame:
    """Attribute each anonymous view to its session's next user, falling back to the previous one.

    The next user takes precedence because anonymous views usually precede a login. Timestamp ties
    are broken by the lowest user ID.
    """
    views = filter_not_null(page_views, "sessionId", "ts")
    columns = ["sessionId", "itemInSession", "ts", "page"]
    anonymous_views = views.filter(col("userId").isNull()).select(*columns)
    joined = as_of_join(
        anonymous_views,
        filter_not_null(views, "userId"),
        Keys.of(views, "sessionId"),
        "userId",
        {"next_user": Direction.FORWARD, "previous_user": Direction.BACKWARD},
    )
    attribution_basis = (
        when(col("next_user").isNotNull(), "next")
        .when(col("previous_user").isNotNull(), "previous")
        .otherwise("none")
    )
    return joined.select(
        *columns,
        coalesce("next_user", "previous_user").alias("attributed_user"),
        attribution_basis.alias("basis"),
    )

"""Data quality checks for the bronze tables, the star schema and the daily mart."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from tonearm.functions.clock import epoch_second_to_date, epoch_second
from tonearm.operators.joins import union_all
from tonearm.operators.seconds import with_per_second_counts
from tonearm.plans.events import is_from_source, filter_not_null, union_by_source
from tonearm.schemas import LISTEN_KEY, LOCATION_KEY, SONG_KEY, USER_ATTRIBUTES
from tonearm.storage.scratch import materialize

_RECORDING_COLUMNS = (*SONG_KEY, "duration")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null, blank, exact distinct and most-frequent-value counts for every column.

    All statistics derive from a single count per column and value. Columns of the same data type
    share a shuffle, and each column is read once.
    """
    labels, unpivoted_by_type = [], defaultdict(list)
    for table, df in tables.items():
        for data_type in dict.fromkeys(field.dataType for field in df.schema):
            names = [field.name for field in df.schema if field.dataType == data_type]
            indexed_cols = [
                col(name).alias(str(i)) for i, name in enumerate(names, len(labels))
            ]
            unpivoted_by_type[data_type].append(
                df.unpivot([], indexed_cols, "number", "value")
            )
            labels += [[table, name] for name in names]
    stats = union_all(
        _compute_value_stats(union_all(dfs)) for dfs in unpivoted_by_type.values()
    )
    columns = stats.sparkSession.tvf.posexplode(lit(labels)).select(
        col("pos").cast("string").alias("number"),
        col("col")[0].alias("table_name"),
        col("col")[1].alias("column_name"),
    )
    return columns.join(stats, "number", "left").drop("number").fillna(0)


def _compute_value_stats(unpivoted: DataFrame) -> DataFrame:
    def count_when(condition: Column) -> Column:
        return when(condition, col("count")).otherwise(0)

    is_string = unpivoted.schema["value"].dataType == StringType()
    is_blank = trim("value") == "" if is_string else lit(False)
    return (
        unpivoted.groupBy("number", "value")
        .count()
        .groupBy("number")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(count_when(col("value").isNull())).alias("null_count"),
            F.sum(count_when(is_blank)).alias("blank_count"),
            count("value").alias("distinct_count"),
            F.max(count_when(col("value").isNotNull())).alias("top_value_count"),
        )
    )


def _build_check_report(rows: DataFrame, **checks: tuple[Column, Column]) -> DataFrame:
    """Return one row per check, summing its `(checked, failed)` expressions over `rows`."""
    results = [
        struct(
            lit(name).alias("check_name"),
            coalesce(F.sum(checked.cast("long")), lit(0)).alias("checked"),
            coalesce(F.sum(failed.cast("long")), lit(0)).alias("failed"),
        )
        for name, (checked, failed) in checks.items()
    ]
    return rows.agg(array(*results).alias("results")).select(inline("results"))


def _count_by_source(keys: Sequence[str], **sources: DataFrame) -> DataFrame:
    """Count rows per key, with one column per source. Sum `count` for pre-aggregated sources."""

    def count_source_rows(name: str) -> Column:
        weight = col("count") if "count" in sources[name].columns else lit(1)
        return F.sum(when(is_from_source(name), weight).otherwise(0)).alias(name)

    return (
        union_by_source(**sources).groupBy(*keys).agg(*map(count_source_rows, sources))
    )


def _hash(columns: Sequence[str]) -> Column:
    # Spark's hash skips nulls, so also hash a null flag for each column.
    return xxhash64(*columns, *map(isnull, columns))


def _compact_key(
    distinct_df: DataFrame, columns: Sequence[str], group_keys: Sequence[str] = ()
) -> list[Column]:
    """Return the hash of `columns`, or the columns themselves if it collides in `distinct_df`.

    Rows with different `group_keys` values may share a hash without counting as a collision.
    """
    collisions = (
        distinct_df.groupBy(*group_keys, _hash(columns))
        .count()
        .filter(col("count") > 1)
    )
    return list(map(col, columns)) if collisions.count() else [_hash(columns)]


def integrity_audit(
    logins: DataFrame, listens: DataFrame, page_views: DataFrame
) -> DataFrame:
    """Count orphaned fact rows, duplicate listens and keys with conflicting attributes.

    Recording and client columns make up most of a listen's size and repeat across many listens.
    Their distinct values are shuffled once, and duplicate detection uses a compact key for each.
    """
    logins, listens, page_views = (
        filter_not_null(df, "userId") for df in (logins, listens, page_views)
    )
    client_cols = [
        name
        for name in listens.columns
        if name not in (*LISTEN_KEY, *_RECORDING_COLUMNS)
    ]
    clients = materialize(listens.groupBy("userId", *client_cols).count(), "clients")
    recordings = materialize(
        listens.select(*_RECORDING_COLUMNS).distinct(), "recordings"
    )
    version_count = col("versions")
    conflict_check = (version_count > 0, version_count > 1)

    def build_orphan_check(count_col: str) -> tuple[Column, Column]:
        return col(count_col), when(version_count == 0, col(count_col))

    users = _count_by_source(
        ["userId"],
        versions=logins.select("userId", *USER_ATTRIBUTES).distinct(),
        listens=clients,
        page_views=page_views.select("userId"),
    )
    locations = _count_by_source(
        LOCATION_KEY,
        versions=logins.select(*LOCATION_KEY, "lon", "lat").distinct(),
        listens=clients,
    )
    songs = _count_by_source(SONG_KEY, versions=recordings)
    listen_counts = listens.groupBy(
        *LISTEN_KEY,
        *_compact_key(recordings, _RECORDING_COLUMNS),
        *_compact_key(clients, client_cols, ["userId"]),
    ).agg(count("*").alias("copies"))
    return union_all(
        [
            _build_check_report(
                users,
                listen_unknown_user=build_orphan_check("listens"),
                page_view_unknown_user=build_orphan_check("page_views"),
                user_conflict=conflict_check,
            ),
            _build_check_report(
                locations,
                listen_unknown_location=build_orphan_check("listens"),
                location_conflict=conflict_check,
            ),
            _build_check_report(songs, song_conflict=conflict_check),
            _build_check_report(
                listen_counts, listen_repeated=(col("copies"), col("copies") - 1)
            ),
        ]
    )


def daily_mart_reconciliation(
    logins: DataFrame, listens: DataFrame, page_views: DataFrame
) -> DataFrame:
    """Reconcile the true daily listen count with the totals of the gold job and the SQL model.

    Both count a listen once per distinct millisecond timestamp in the same second. The gold job
    uses only events with a user ID, while the SQL model uses all events.
    """
    timestamps = (
        union_by_source(logins=logins, listens=listens, page_views=page_views)
        .groupBy("ts")
        .agg(bool_or(col("userId").isNotNull()).alias("has_user"))
    )
    weighted_listens = with_per_second_counts(
        filter_not_null(listens, "userId", "sessionId").withColumn(
            "second", epoch_second()
        ),
        timestamps.withColumn("second", epoch_second()),
        job_weight=col("has_user"),
        sql_weight=lit(True),
    )
    overcounted_user = when(col("job_weight") > 1, col("userId"))
    return weighted_listens.groupBy(
        epoch_second_to_date("second").alias("event_date")
    ).agg(
        count("*").alias("true_count"),
        F.sum("job_weight").alias("job_count"),
        F.sum("sql_weight").alias("sql_count"),
        count_distinct(overcounted_user).alias("users_overcounted"),
    )


def compare_marts(
    job: DataFrame, model: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Compare two outputs of `gold.unpivot_marts` row by row.

    A row differs if it exists on only one side, or if its values differ by more than the relative
    `tolerance`, which allows for floating-point error caused by summation order.
    """
    sides = {"job": job, "model": model}
    value = col("measure_value")
    comparison = (
        union_by_source(**sides)
        .groupBy("mart", "measure", "group_key")
        .agg(
            *[count_if(is_from_source(side)).alias(f"{side}_rows") for side in sides],
            *[F.max(when(is_from_source(side), value)).alias(side) for side in sides],
        )
    )
    is_close = F.abs(col("job") - col("model")) < tolerance * F.abs("job")
    row_counts_match = col("job_rows") == col("model_rows")
    is_match = row_counts_match & (col("job").eqNullSafe(col("model")) | is_close)
    return comparison.groupBy("mart", "measure").agg(
        *[F.sum(f"{side}_rows").alias(f"{side}_rows") for side in sides],
        (count("*") - count_if(is_match)).alias("differing_rows"),
        *[F.sum(side).alias(f"{side}_total") for side in sides],
    )

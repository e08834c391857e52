"""Detect and isolate hot keys, which have too many rows for a single task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tonearm.operators.joins import lookup_join
from tonearm.operators.pruning import MAX_BROADCAST_KEYS
from tonearm.storage.scratch import materialize

HOT_KEY_SETTING = "spark.tonearm.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000


@dataclass(frozen=True)
class Keys:
    """Key columns and their skewed values. `hot` is None if there are no hot keys."""

    columns: Sequence[str]
    hot: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, *columns: str) -> "Keys":
        """Detect hot keys in integer `columns` by row count. Affects performance, not results."""
        threshold = int(
            df.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
        )
        over_threshold = (
            df.groupBy(*columns)
            .count()
            .filter(col("count") > threshold)
            .select(*columns)
        )
        hot_keys = materialize(over_threshold, "hot-keys")
        hot_key_count = hot_keys.count()
        if not hot_key_count:
            return cls(columns, None)
        return cls(
            columns,
            broadcast(hot_keys) if hot_key_count <= MAX_BROADCAST_KEYS else hot_keys,
        )

    def ordinary_rows(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.hot is None
            else lookup_join(df, self.hot, self.columns, "left_anti")
        )

    def hot_rows(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self.hot, self.columns, "left_semi")

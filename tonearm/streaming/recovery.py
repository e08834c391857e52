"""Check that the silver streams recover from their checkpoints on a given file system."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tonearm.lake import Lake
from tonearm.operators.joins import union_all
from tonearm.schemas import AUTH, SILVER_SCHEMAS
from tonearm.sources.tables import Bronze, read_silver
from tonearm.streaming.group import StreamGroup
from tonearm.streaming.silver import conform

_DIMENSION, _FACT = "dim_user", "fact_auth_events"


def simulate_restarts(login_batches: Sequence[DataFrame], lake: Lake) -> DataFrame:
    """Load batches of logins into an empty lake, restarting the streams between batches.

    Returns each user dimension row with its 1-based `written_in_run` and the user's `fact_rows`.
    A repeated user or an incorrect count indicates duplicate processing or data loss.
    """
    spark = login_batches[0].sparkSession
    bronze = Bronze(spark, lake.bronze)
    previous_files, users_per_run = set(), []
    for run_number, logins in enumerate(login_batches, start=1):
        logins.write.parquet(bronze.path(AUTH), mode="append")
        with StreamGroup(lake.checkpoints) as streams:
            conform(streams, bronze, lake.silver, [_DIMENSION, _FACT])
        files = set(read_silver(spark, lake.silver, _DIMENSION).inputFiles())
        new_users = spark.read.schema(SILVER_SCHEMAS[_DIMENSION]).parquet(
            *(files - previous_files)
        )
        users_per_run.append(
            new_users.select("userId", lit(run_number).alias("written_in_run"))
        )
        previous_files = files
    fact_counts = read_silver(spark, lake.silver, _FACT).groupBy("userId").count()
    users = union_all(users_per_run).join(
        fact_counts.toDF("userId", "fact_rows"), "userId", "left"
    )
    return users.fillna(0, "fact_rows")

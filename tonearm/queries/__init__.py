"""Entry points for every table, job and report: `query(spark, data_folder) -> DataFrame`.

`data_folder` contains the bronze tables (`listen_events`, ...) and, for queries that need them,
the archived topics (`listen_topic`, ...). A query that wraps a job runs it in a new scratch lake
under the shared scratch folder and returns the output the job wrote there.

The `sql` folder contains reference DuckDB SQL for each exact query; see `definitions`.
"""

"""Structured Streaming jobs that update results incrementally as feed files arrive.

Rows can arrive weeks late and must still be included, so no job sets a watermark. Small state,
keyed by store and product or by store and day, is kept in Spark's state store. State that grows
with every sale is kept in Parquet tables partitioned by week, and each batch reads only the
affected partitions.

Every table commits the latest batch ID together with that batch's rows, so writes are idempotent
when Spark reprocesses a batch after a restart.
"""

"""Backfill a streaming job from historical warehouse data."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from tillstock.session import run_concurrently
from tillstock.sources.warehouse import Warehouse, iter_load_batches
from tillstock.streaming.job import StreamJob


def replay(
    job: StreamJob, warehouse: Warehouse, feed_root: str, cutoffs: Sequence[datetime]
) -> None:
    """Write every row to ``<feed_root>/<feed>`` in arrival order, one batch per cutoff.

    The job starts after each batch is written and stops once caught up, like a scheduled run.
    The next batch is written concurrently while the job runs.
    """
    tables = {"sales": warehouse.sales, "inventory": warehouse.inventory}
    feed_folders = {feed: f"{feed_root}/{feed}" for feed in job.feeds}
    wait_tasks = []
    for feed_batches in zip(
        *(iter_load_batches(tables[feed], cutoffs) for feed in job.feeds)
    ):
        write_tasks = [
            partial(batch_df.write.parquet, folder, mode="append")
            for batch_df, folder in zip(feed_batches, feed_folders.values())
        ]
        run_concurrently(warehouse.spark, [*write_tasks, *wait_tasks])
        wait_tasks = [job.start(feed_folders).awaitTermination]
    run_concurrently(warehouse.spark, wait_tasks)

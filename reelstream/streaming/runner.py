"""Starting and finishing streaming queries."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame

CATCH_UP = {"availableNow": True}
LIVE = {"processingTime": "5 seconds"}


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                trigger: dict | None = None, output_mode: str = "append", query_name: str | None = None):
    """Start a ``foreachBatch`` query; ``handler(batch_df, batch_id)`` must be idempotent per id."""
    w = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
         .option("checkpointLocation", checkpoint).trigger(**(trigger or CATCH_UP)))
    if query_name:
        w = w.queryName(query_name)
    return w.start()


def finish(*queries) -> None:
    """Wait for bounded (``availableNow``) queries to end and surface their errors."""
    for q in queries:
        q.awaitTermination()
        err = q.exception()
        if err is not None:
            raise err


def records_progress(checkpoint: str, trigger: dict | None) -> str | None:
    """Where a live stream counts the records it has read; bounded runs have no limit in records."""
    return None if "availableNow" in (trigger or CATCH_UP) else f"{checkpoint}-records"


def checkpoint_for(work_dir: str, name: str) -> str:
    return os.path.join(work_dir, "_checkpoints", name)

"""Progress logging for streaming queries: throughput, dropped late rows and state size."""

import logging

from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

log = logging.getLogger(__name__)


def format_progress(progress: StreamingQueryProgress) -> str:
    """Format a micro-batch's input row count, duration, dropped late rows and state size as a log line.

    If no state rows are reported, state is shown as its combined memory and disk usage.
    """
    late_rows = sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    )
    state_rows = sum(operator.numRowsTotal for operator in progress.stateOperators)
    state_bytes = sum(
        operator.memoryUsedBytes + operator.customMetrics.get("rocksdbSstFileSize", 0)
        for operator in progress.stateOperators
    )
    state_size = state_rows if state_rows > 0 else f"{state_bytes / 1e6:.1f} MB"
    return (
        f"{progress.name}: trigger {progress.batchId} read {progress.numInputRows} rows "
        f"in {progress.batchDuration} ms, dropped {late_rows} as late, holds {state_size} in state"
    )


class ProgressLogger:
    """Logs a query's latest progress when polled, skipping updates that were already logged."""

    def __init__(self) -> None:
        self._logged: dict[str, str] = {}

    def poll(self, query: StreamingQuery) -> None:
        progress = query.lastProgress if log.isEnabledFor(logging.INFO) else None
        if progress and self._logged.get(progress.name) != progress.timestamp:
            self._logged[progress.name] = progress.timestamp
            log.info("%s", format_progress(progress))

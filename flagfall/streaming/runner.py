"""Trigger, batch size and checkpoint handling for the streaming jobs."""

from dataclasses import dataclass

from pyspark.sql.streaming import DataStreamWriter


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger options. Neither affects a job's result.

    Attributes:
        max_files_per_batch: Maximum files per micro-batch. Splits a backlog so that an interruption loses at most one
            batch of work.
        interval: Processing-time trigger interval, such as ``"5 minutes"``. If unset, the job processes the available
            files and returns. The next run with the same output directory resumes from the checkpoint.
    """

    max_files_per_batch: int = 1_000
    interval: str | None = None


DEFAULT_STREAM_OPTIONS = Pace()


def run_stream(writer: DataStreamWriter, base_dir: str, name: str, pace: Pace) -> None:
    """Run a streaming query until it terminates, checkpointing under ``base_dir`` next to the output table."""
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", f"{base_dir}/checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

"""Run streaming queries over newly arrived files."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from pricewatch.sources.workspace import temporary_folder

# Set this to an interval such as "1 minute" to keep streams running until they are stopped.
TRIGGER_INTERVAL_SETTING = "spark.pricewatch.triggerInterval"


def process_arrivals(
    stream_df: DataFrame,
    output_dir: str,
    apply_batch: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> None:
    """Call ``apply_batch`` on each new micro-batch and, by default, return once all available data is processed.

    Progress is checkpointed in ``output_dir``, so a scheduler can safely rerun a job at any frequency. After a
    failure Spark replays the unfinished batch with the same tag, which makes commits under that tag idempotent.

    Each micro-batch belongs to a cloned session that may have adaptive query execution disabled. Jobs therefore
    materialize it first and run their joins on the result.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_folder(stream_df.sparkSession):
            apply_batch(batch_df, f"batch-{batch_id}")

    interval = stream_df.sparkSession.conf.get(TRIGGER_INTERVAL_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(run_batch)
        .trigger(**trigger)
    )
    writer.option(
        "checkpointLocation", f"{output_dir}/progress"
    ).start().awaitTermination()

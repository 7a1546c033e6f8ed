"""React to landing files as they arrive.

Each micro-batch of new files is ingested with per-file rules (a failing
file fails alone and stays in landing; of equal contents the first arrival
loads), then the warehouse is refreshed and the quality suite runs; the run's
state and a PIPELINE_COMPLETED or PIPELINE_FAILED event are recorded.

A batch's parsed records and outcomes are stored before any other data, under
its batch id. A batch replayed after a crash starts from them, even if its files
are archived by then, and adds only what is missing, so a restart neither loses
nor repeats anything. The file source tracks paths, so an update
delivered under a reused file name in a new delivery folder is still seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans import ingest as ing
from ledgerlake.plans.metadata import utc_now
from ledgerlake.plans.pipeline import emit, record_transition
from ledgerlake.plans.quality import run_suite
from ledgerlake.plans.warehouse import STAGING_TABLES, refresh
from ledgerlake.sources.store import TableStore
from ledgerlake.streaming.common import run_until_caught_up, table_stream, trigger_kwargs


def handle_arrivals(lake: ing.Lake, batch: DataFrame, batch_id: int, landing_folder: str | None = None) -> None:
    """Ingest, refresh and test one micro-batch of arrived files."""
    spark = lake.spark
    logs = lake.logs
    logs.create_if_absent()
    run_id = f"arrival-{batch_id:08d}"
    record_transition(logs, run_id, "RUNNING", {"step": "ingestion", "batch": batch_id})
    ing.plan_ingest(lake, batch, utc_now(), run_id, stop_on_failure=False, arrival_order=True)
    ing.apply_ingest(lake, batch, run_id, landing_folder)
    failed = not spark.read.parquet(f"{lake.run_path(run_id)}/outcomes").filter("outcome = 'failed'").isEmpty()
    store = TableStore(spark, f"{lake.root}/warehouse")
    try:
        refresh(spark, lambda t: lake.read_raw(t) if lake.has_raw(t) else None, store, logs)
        _, passed = run_suite({t: store.read(f"stg_{t}") for t in STAGING_TABLES}, logs)
        failed = failed or not passed
    except Exception:
        failed = True
    status = "FAILED" if failed else "SUCCESS"
    record_transition(logs, run_id, status, {"batch": batch_id})
    emit(logs, run_id, "PIPELINE_FAILED" if failed else "PIPELINE_COMPLETED", {"batch": batch_id, "status": status})


def start_file_arrival(landing: DataFrame, lake: ing.Lake, checkpoint: str, landing_folder: str | None = None, processing_time: str | None = None):
    return (
        landing.writeStream.foreachBatch(lambda batch, bid: handle_arrivals(lake, batch, bid, landing_folder))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_kwargs(processing_time))
        .start()
    )


def arrival_outcomes(lake: ing.Lake) -> DataFrame:
    """One outcome row per file handled so far."""
    return lake.spark.read.parquet(f"{lake.run_path('arrival-*')}/outcomes").select(*ing.OUTCOME_COLUMNS)


def stream_file_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files handled as they arrive, in a lake seeded from the given
    raw tables and ledger; one outcome row per listed file."""
    lake = ing.new_lake(spark, tables_dir, "stream_file_arrival")
    landing = table_stream(spark, tables_dir, "landing_files")
    run_until_caught_up(start_file_arrival(landing, lake, f"{lake.root}/checkpoint"))
    return arrival_outcomes(lake)

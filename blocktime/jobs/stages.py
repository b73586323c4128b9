"""Resumable pipeline stages, tracked with completion markers."""

import logging
from collections.abc import Callable

from pyspark.sql import SparkSession

from blocktime import storage

log = logging.getLogger(__name__)


def run_stages(
    spark: SparkSession, output: str, run_id: str, **stages: Callable[[], object]
) -> None:
    """Run the stages in order, skipping those already completed for this ``run_id``.

    An interrupted stage reruns from the beginning, so each stage must overwrite its own output.
    """
    for name, stage in stages.items():
        marker_path = f"{output}/runs/{run_id}/{name}.json"
        if storage.exists(spark, marker_path):
            log.info("run %s has already finished stage %s", run_id, name)
            continue
        stage()
        storage.write_json(spark, marker_path, {"run_id": run_id, "finished": name})

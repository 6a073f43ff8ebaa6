"""Helpers for reading Spark's event log, which records every plan and task of a job, including its eager steps."""

import json
from collections import defaultdict
from pathlib import Path


class EventLog:
    """Reader for the Spark events logged after this object was created."""

    def __init__(self, spark, log_dir: Path):
        self._bus = spark.sparkContext._jsc.sc().listenerBus()
        (self._file,) = (
            path for path in log_dir.iterdir() if not path.name.startswith(".")
        )
        self._bus.waitUntilEmpty()
        self._start = self._file.stat().st_size

    def _read(self, event_type: str) -> list[dict]:
        self._bus.waitUntilEmpty()
        with self._file.open("rb") as log_file:
            log_file.seek(self._start)
            complete_lines = (
                line
                for line in log_file
                if line.startswith(b'{"Event"') and line.endswith(b"\n")
            )
            return [
                json.loads(line)
                for line in complete_lines
                if event_type.encode() in line[:120]
            ]

    def plans(self) -> list[dict]:
        """Return the root node of each SQL execution's initial physical plan."""
        return [event["sparkPlanInfo"] for event in self._read("SQLExecutionStart")]

    def replanned(self) -> list[dict]:
        """Return the root node of each plan update made by adaptive query execution (AQE)."""
        return [
            event["sparkPlanInfo"] for event in self._read("SQLAdaptiveExecutionUpdate")
        ]

    def _task_metrics(self) -> list[tuple[int, dict]]:
        return [
            (task["Stage ID"], task["Task Metrics"])
            for task in self._read("TaskEnd")
            if "Task Metrics" in task
        ]

    def shuffled_rows(self) -> dict[int, list[int]]:
        """Return the number of shuffle records read by each task, grouped by stage ID."""
        counts_by_stage = defaultdict(list)
        for stage_id, metrics in self._task_metrics():
            counts_by_stage[stage_id].append(
                metrics["Shuffle Read Metrics"]["Total Records Read"]
            )
        return counts_by_stage

    def written_rows(self) -> int:
        """Return the total number of output records written by all tasks."""
        return sum(
            metrics["Output Metrics"]["Records Written"]
            for _, metrics in self._task_metrics()
        )

    def failed_fetches(self) -> int:
        """Return the number of tasks that ended with a shuffle fetch failure."""
        return sum(
            task["Task End Reason"]["Reason"] == "FetchFailed"
            for task in self._read("TaskEnd")
        )

    def scanned_rows(self) -> int:
        """Return the total number of input records read by all tasks."""
        return sum(
            metrics["Input Metrics"]["Records Read"]
            for _, metrics in self._task_metrics()
        )

    def scanned_rows_by_delivery(self) -> dict[int, int]:
        """Return the number of input records read in each streaming micro-batch, keyed by batch ID."""
        batch_id_by_stage = {
            stage_id: int(job["Properties"]["streaming.sql.batchId"])
            for job in self._read("JobStart")
            for stage_id in job["Stage IDs"]
            if "streaming.sql.batchId" in job["Properties"]
        }
        counts_by_batch = defaultdict(int)
        for stage_id, metrics in self._task_metrics():
            if stage_id in batch_id_by_stage:
                counts_by_batch[batch_id_by_stage[stage_id]] += metrics[
                    "Input Metrics"
                ]["Records Read"]
        return counts_by_batch


def walk_plan_nodes(*plans: dict):
    """Yield every node of the given plans in pre-order."""
    for plan in plans:
        yield plan
        yield from walk_plan_nodes(*plan["children"])

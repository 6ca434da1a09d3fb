"""Streaming validation of incoming branch extract files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.plans.deliveries.files import classify_files
from tallyweave.plans.deliveries.scan import scan_lines
from tallyweave.scratch import materialize
from tallyweave.sources.keyed import MAX_WRITES, KeyedTable
from tallyweave.streaming.stages import AppendStage, UpdateStage, run_stages

COUNT_COLUMNS = ["n_files", "n_accepted", "n_refused", "good_lines", "bad_lines"]


class ExtractIntake:
    """Maintains one row per delivery in ``output/state``; rejected files go to ``output/quarantine``.

    A file is rejected if it lacks the expected header for its kind. A delivery is ready to reconcile
    once an opening file and a movement file have been accepted and no file has been rejected.
    """

    def __init__(self, files: DataFrame, output: str):
        classified = classify_files(files)
        rejected = classified.filter("NOT has_header").select(*files.columns, "kind")
        self.state = KeyedTable(
            files.sparkSession, f"{output}/state", ["delivery_id"], MAX_WRITES
        )
        self.quarantine = AppendStage(rejected, output, "quarantine")
        self._checks = UpdateStage(classified, output, "state", self._update)

    def run(self) -> "ExtractIntake":
        """Validate the files that have arrived since the last run."""
        run_stages(self._checks, self.quarantine)
        return self

    def read(self) -> DataFrame:
        """Return each delivery's cumulative counts and ``ready`` flag."""
        ready_expr = (
            "has_opening AND latest_file_date IS NOT NULL AND n_refused = 0 AS ready"
        )
        return self.state.read().selectExpr(
            "delivery_id", *COUNT_COLUMNS, "latest_file_date", ready_expr
        )

    def _update(self, files: DataFrame, tag: str) -> None:
        states = _aggregate_state(_compute_state_deltas(files))
        if self.state.exists():
            states = materialize(states)
            previous_states = self.state.read().join(states, "delivery_id", "left_semi")
            states = _aggregate_state(states.unionByName(previous_states))
        self.state.upsert(states, tag)


def _compute_state_deltas(files: DataFrame) -> DataFrame:
    """Return a delivery state delta for each file and for each line of an accepted file."""
    file_deltas = files.selectExpr(
        "delivery_id",
        "1 AS n_files",
        "int(has_header) AS n_accepted",
        "int(NOT has_header) AS n_refused",
        "if(has_header, file_date, NULL) AS latest_file_date",
        "kind = 'opening' AND has_header AS has_opening",
    )
    line_deltas = scan_lines(files.filter("has_header")).selectExpr(
        "delivery_id",
        "int(reject IS NULL) AS good_lines",
        "int(reject IS NOT NULL) AS bad_lines",
    )
    return file_deltas.unionByName(line_deltas, allowMissingColumns=True)


def _aggregate_state(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("delivery_id").agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in COUNT_COLUMNS),
        F.max("latest_file_date").alias("latest_file_date"),
        F.bool_or("has_opening").alias("has_opening"),
    )

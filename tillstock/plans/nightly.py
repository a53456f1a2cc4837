"""The nightly pipeline for one run date, from five landing files to queryable tables.

Each step overwrites its own output and is recorded in a journal on completion. An interrupted run
resumes at the first incomplete step, while a completed run restarts from the beginning.
"""

import json
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from tillstock.landing.folder import missing_files, get_nightly_paths
from tillstock.plans.publish import (
    DIMENSIONS,
    LAYOUTS,
    DeliveredFiles,
    LandedFiles,
    create_outputs,
    publish_from_files,
)
from tillstock.plans.unload import unload
from tillstock.session import run_concurrently
from tillstock.sources.dated import stamp
from tillstock.sources.filesystem import Location
from tillstock.sources.warehouse import Warehouse

STEPS = ("unload", "fact", "dimensions", "register")
TABLE_PREFIX = "weekly_"


class MissingFilesError(RuntimeError):
    """Raised when a run's landing files are missing or late. ``names`` lists those files."""

    def __init__(self, landing_folder: str, names: list[str]):
        super().__init__(f"Missing in {landing_folder}: {', '.join(names)}")
        self.names = names


class DeliveredFilesRun:
    """A nightly run that reads externally delivered files without modifying them.

    It publishes to ``dimensions`` in the output folder, and to ``fact`` or ``fact_as_coded``,
    depending on the ``layout``. ``tables`` maps each output to its registered table name.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_folder: str,
        output_folder: str,
        run_date: date,
        layout: str = "one-row",
        table_prefix: str = TABLE_PREFIX,
    ):
        self.spark, self.run_date = spark, run_date
        self.landing_folder = landing_folder
        self.output_folder = output_folder
        self._layout = LAYOUTS[layout]
        output_names = {
            "fact": self._layout.output_name,
            **{name: name for name in DIMENSIONS},
        }
        self.tables = {
            output: f"{table_prefix}{name}" for output, name in output_names.items()
        }
        self.outputs = create_outputs(
            spark,
            f"{output_folder}/{output_names['fact']}",
            f"{output_folder}/dimensions",
        )
        self._journal = self._control_file("journal", f"{output_names['fact']}.txt")

    def run(self, stop_after: str = STEPS[-1]) -> None:
        """Run the pending steps, up to and including ``stop_after``."""
        completed_steps = (
            self._journal.read_text().split() if self._journal.exists() else []
        )
        if STEPS[-1] in completed_steps:
            completed_steps = []
        for step, action in self._actions().items():
            if step not in completed_steps and STEPS.index(step) <= STEPS.index(
                stop_after
            ):
                action()
                completed_steps.append(step)
                self._journal.write_text("\n".join(completed_steps))

    def _actions(self) -> dict[str, Callable[[], object]]:
        return {
            "fact": partial(self._publish, "fact"),
            "dimensions": partial(self._publish, *DIMENSIONS),
            "register": self._register,
        }

    def _files(self) -> LandedFiles:
        return DeliveredFiles(
            self.spark, get_nightly_paths(self.landing_folder, stamp(self.run_date))
        )

    def _control_file(self, subfolder: str, suffix: str) -> Location:
        return Location(
            self.spark,
            f"{self.output_folder}/{subfolder}/{stamp(self.run_date)}.{suffix}",
        )

    def _require_files(self) -> None:
        """If files are missing, write a notice, reset the journal for a full rerun, and raise."""
        missing = missing_files(self.spark, self.landing_folder, stamp(self.run_date))
        if missing:
            notice = {
                "check_dt": str(self.run_date),
                "missing_files": ",".join(missing),
            }
            self._control_file("notices", "json").write_text(json.dumps(notice))
            self._journal.write_text("")
            raise MissingFilesError(self.landing_folder, missing)

    def _publish(self, *names: str) -> None:
        self._require_files()
        outputs = {name: self.outputs[name] for name in names}
        publish_from_files(self._files(), outputs, self.run_date, self._layout.build)

    def _register(self) -> None:
        actions = [
            partial(self.outputs[name].register, self.tables[name])
            for name in self.tables
        ]
        run_concurrently(self.spark, actions)


class NightlyRun(DeliveredFilesRun):
    """A nightly run that first unloads its five input files from the warehouse."""

    def __init__(
        self,
        warehouse: Warehouse,
        landing_folder: str,
        output_folder: str,
        run_date: date,
        layout: str = "one-row",
        table_prefix: str = TABLE_PREFIX,
    ):
        folders = landing_folder, output_folder
        super().__init__(warehouse.spark, *folders, run_date, layout, table_prefix)
        self.warehouse = warehouse

    def _actions(self) -> dict[str, Callable[[], object]]:
        unload_action = partial(
            unload, self.warehouse, self.landing_folder, self.run_date
        )
        return {"unload": unload_action, **super()._actions()}

    def _files(self) -> LandedFiles:
        return LandedFiles(self.spark, super()._files().paths, own_unload=True)

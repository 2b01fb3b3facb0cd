"""The clustering job: from a folder of pickup files to a zone model and demand reports."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hotzones.defaults import ITERATIONS, SEED, TRAIN_PERCENT, ZONES
from hotzones.functions.fields import ISO_TIME, TimeFormat
from hotzones.operators import demand
from hotzones.operators.centers import Centers
from hotzones.operators.features import held_out_rows, split_at_random, training_rows
from hotzones.operators.kmeans import fit_kmeans
from hotzones.operators.pickups import (
    QUARANTINED_PICKUP_COLUMNS,
    validate_pickups,
    validated_pickups_schema,
)
from hotzones.runtime import BALANCED_SCAN_CONF, cached, job_settings, run_concurrently
from hotzones.schemas import PICKUP_COLUMNS
from hotzones.sinks.json_export import export_json
from hotzones.sinks.quarantine import TableWithQuarantine
from hotzones.sinks.versions import VersionedOutput, save_kmeans
from hotzones.sources.trip_files import read_trip_files

REPORTS = (
    "by_slot_and_zone",
    "by_hour_and_zone",
    "by_zone",
    "sql_by_zone",
    "sql_by_hour",
)


@dataclass(frozen=True)
class ClusteringSettings:
    """Parsing, train/test split and k-means settings; see `pickups.parse_pickups` for `truncate`."""

    zones: int = ZONES
    iterations: int = ITERATIONS
    train_percent: int = TRAIN_PERCENT
    seed: int = SEED
    time_formats: tuple[TimeFormat, ...] = (ISO_TIME,)
    truncate: bool = False
    view: str = demand.SCORED_VIEW


@dataclass(frozen=True)
class ClusteringRun:
    """The result of a clustering run.

    Attributes:
        folder: Contains `pickups`, `centers`, `reports` (one table per report) and `export`.
        centers: The fitted cluster centers.
        scored: All pickups that have coordinates, with `split` and `prediction` columns.
        quarantine: Rejected lines, with their raw text and rejection reason.
    """

    folder: str
    centers: Centers
    scored: DataFrame
    quarantine: DataFrame

    def report(self, name: str) -> DataFrame:
        """Read one of the test set `REPORTS`, sorted by `row_no` if that column is present."""
        report_df = self.scored.sparkSession.read.parquet(
            f"{self.folder}/reports/{name}"
        )
        return (
            report_df.orderBy("row_no") if "row_no" in report_df.columns else report_df
        )


def cluster_trip_files(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    settings: ClusteringSettings = ClusteringSettings(),
) -> ClusteringRun:
    """Fit zones on a random training split of the pickups and report demand on the test split.

    Each run adds a version to `output_folder/runs` and replaces the model in
    `output_folder/model`. The scored test pickups remain registered as the view `settings.view`.
    """
    with (
        job_settings(spark),
        VersionedOutput(spark, f"{output_folder}/runs").replace() as run_folder,
    ):
        table = _load_and_split(spark, input_folder, f"{run_folder}/pickups", settings)
        pickups_df = table.accepted().select(*PICKUP_COLUMNS, "split")
        model = fit_kmeans(
            training_rows(pickups_df),
            k=settings.zones,
            iterations=settings.iterations,
            seed=settings.seed,
        )
        centers = Centers.of_model(model)
        scored_df = centers.assign(pickups_df).drop("cost")
        with (
            cached(held_out_rows(scored_df)) as test_df,
            cached(
                demand.count_by_slot_and_zone(test_df), eager=True
            ) as slot_counts_df,
        ):
            tables = _build_reports(test_df, slot_counts_df, settings)
            tables["centers"] = centers.table(spark).coalesce(1)
            run_concurrently(
                spark,
                partial(export_json, test_df, f"{run_folder}/export"),
                *[
                    partial(df.write.parquet, f"{run_folder}/{name}")
                    for name, df in tables.items()
                ],
            )
        save_kmeans(spark, model, f"{output_folder}/model")
    quarantine_df = table.quarantined().select(*QUARANTINED_PICKUP_COLUMNS)
    return ClusteringRun(run_folder, centers, scored_df, quarantine_df)


def _load_and_split(
    spark: SparkSession,
    input_folder: str,
    output_path: str,
    settings: ClusteringSettings,
) -> TableWithQuarantine:
    """Parse the files once and materialize the result, which also keeps the random split stable."""
    validated_df = validate_pickups(
        read_trip_files(spark, input_folder),
        time_formats=settings.time_formats,
        truncate=settings.truncate,
    )
    schema = f"{validated_pickups_schema(settings.truncate)}, split string"
    table = TableWithQuarantine(spark, output_path, schema, partition_by=["split"])
    with job_settings(spark, BALANCED_SCAN_CONF):
        table.write(
            split_at_random(validated_df, settings.train_percent, settings.seed)
        )
    return table


def _build_reports(
    test_df: DataFrame, slot_counts_df: DataFrame, settings: ClusteringSettings
) -> dict[str, DataFrame]:
    spark = test_df.sparkSession
    demand.register_scored_view(test_df, settings.view)
    reports = (
        slot_counts_df,
        *demand.roll_up(slot_counts_df),
        demand.query_view(spark, demand.COUNT_BY_ZONE_SQL, settings.view),
        demand.query_view(spark, demand.COUNT_BY_HOUR_SQL, settings.view),
    )
    return {
        f"reports/{name}": report_df
        for name, report_df in zip(REPORTS, reports, strict=True)
    }

"""Ingest Excel workbooks and CSV files from a drop folder, reporting any corrupt files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedloom.plans.sheets import (
    Leads,
    SatisfactionAnswers,
    validate_files,
    record_outcomes,
)
from feedloom.plans.spa import EXPORTS
from feedloom.plans.sync import Run, SyncReport, sync_in_parallel
from feedloom.session import Workspace, materialize
from feedloom.sources.delimited import read_delimited
from feedloom.sources.feeds import SHEET_ROWS
from feedloom.sources.sheets import FILE_KEY, repartition_by_block
from feedloom.sources.uploads import ERROR_ROW, list_uploads
from feedloom.sources.workbooks import read_workbooks

_LOADS = (*EXPORTS, Leads, SatisfactionAnswers)


def read_uploads(spark: SparkSession, folder: str, sheet: int = 1) -> DataFrame:
    """Read all .xlsx and .csv files under `folder` in the format of the `sheet_rows` feed.

    Each non-empty file also gets a sentinel row (`row_no` -1, no cells) so it is always reported.
    """
    workbooks = read_workbooks(list_uploads(spark, folder, "*.xlsx"), sheet)
    sentinels = list_uploads(spark, folder, "*").selectExpr(
        *FILE_KEY, "-1 AS row_no", "array() AS cells"
    )
    return workbooks.unionByName(read_delimited(spark, folder)).unionByName(sentinels)


def load_uploads(
    run: Run, file_path: str | None = None, sheet: int = 1
) -> tuple[DataFrame, list[SyncReport]]:
    """Load the spa and sheet tables from the run's feed folder, optionally only from `file_path`.

    Returns the outcome of each file, with `error` set for corrupt files, and a report per table.
    """
    spark = run.feeds.spark
    with Workspace(spark, "uploads") as workspace:
        sheet_rows = read_uploads(spark, run.feeds.folder, sheet)
        if file_path is not None:
            sheet_rows = sheet_rows.where(col("file_path") == file_path)
        run = run.reading(
            SHEET_ROWS, workspace.store(repartition_by_block(sheet_rows))[0]
        )
        sheet_rows = run.feeds.read(SHEET_ROWS)
        validation_results = validate_files(
            sheet_rows, [entity_cls() for entity_cls in _LOADS]
        )
        files = record_outcomes(run.warehouse, "drop_folder", validation_results)
        reports = sync_in_parallel(run, *(entity_cls(files) for entity_cls in _LOADS))
        errors = sheet_rows.where(col("row_no") == ERROR_ROW).selectExpr(
            *FILE_KEY, "cells[0] AS error"
        )
        outcomes = files.drop("positions", "last_row_no").join(
            errors, [*FILE_KEY], "left"
        )
        return materialize(outcomes), reports

"""Tests for parsing uploaded files, using Python's ``csv`` module as the reference."""

import csv
import io
import re
from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from tablelearn.plans.uploads import ingestion, inspection
from tablelearn.plans.wine.serving import wine_upload_grading
from tablelearn.sources.documents import read_folder_as_uploads
from tablelearn.sources.tables import BIOPSY_SCORE_COLUMNS, CSV_UPLOADS, WINE_ASSAYS
from tablelearn.streaming.classifiers import stream_biopsy_file_scoring
from tests.plans.test_biopsies import load_features_and_labels
from tests.support import plain
from tests.support.frames import assert_same_rows, collect_sorted_rows, to_pandas


def iter_uploads(tables: str) -> Iterator[tuple[int, str, list[str], list[list[str]]]]:
    """Yield the ID, dataset, normalised column names and records of each upload."""
    for upload in pd.read_parquet(CSV_UPLOADS.path(tables)).itertuples():
        buffer = io.StringIO((upload.csv_text or "").removeprefix("\ufeff"), newline="")
        header, *records = [record for record in csv.reader(buffer) if record] or [[]]
        columns = [cell.strip(" ").lower().replace(" ", "_") for cell in header]
        yield upload.upload_id, upload.dataset, columns, records


def iter_complete_records(
    tables: str, dataset: str, required_columns=None
) -> Iterator[tuple[int, dict[str, str]]]:
    for upload_id, upload_dataset, columns, records in iter_uploads(tables):
        if upload_dataset == dataset and set(
            required_columns or inspection.REQUIRED_COLUMNS[dataset]
        ) <= set(columns):
            for record in records:
                if len(record) == len(columns):
                    yield upload_id, dict(zip(columns[::-1], record[::-1]))


def number(cell: str) -> float | None:
    return float(cell) if re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", cell) else None


def is_blank(cell: str) -> bool:
    return cell.strip(" ") in ("", "NaN")


def parse_timestamp(cell: str) -> datetime | None:
    for fmt in ("%Y/%m/%d %H:%M", "%Y-%m-%d %H:%M:%S"):
        try:
            return datetime.strptime(cell.strip(" "), fmt)
        except ValueError:
            continue
    return None


def assert_query_returns(query, spark, tables: str, expected: list[tuple]) -> None:
    actual = query(spark, tables)
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))


def test_upload_validation(spark, tables):
    expected = []
    for upload_id, dataset, columns, records in iter_uploads(tables):
        missing = ",".join(
            sorted(set(inspection.REQUIRED_COLUMNS.get(dataset, ())) - set(columns))
        )
        n_ragged = sum(len(record) != len(columns) for record in records)
        checks = {
            "empty": not columns,
            "missing_columns": missing,
            "no_records": not records,
        }
        checks |= {"ragged": n_ragged}
        status = next((name for name, failed in checks.items() if failed), "ok")
        expected.append((upload_id, status, missing, len(records), n_ragged))
    assert_query_returns(inspection.csv_upload_validation, spark, tables, expected)


def test_schema_inference(spark, tables):
    expected = []
    for upload_id, _, columns, records in iter_uploads(tables):
        for index, name in enumerate(columns):
            cells = [record[index] for record in records if len(record) == len(columns)]
            non_blank = [cell for cell in cells if not is_blank(cell)]
            dtype = (
                "integer"
                if non_blank == cells and "." not in "".join(cells)
                else "float"
            )
            if not cells or None in map(number, non_blank):
                dtype = "text"
            expected.append(
                (upload_id, index + 1, name, dtype, len(cells), len(non_blank))
            )
    assert_query_returns(inspection.csv_schema_inference, spark, tables, expected)


def test_load_csv_ingestion(spark, tables):
    series = {}
    for upload_id, cells in iter_complete_records(tables, "load"):
        load = cells["power_load"]
        if parse_timestamp(cells["time"]) and (
            is_blank(load) or number(load) is not None
        ):
            series.setdefault(upload_id, set()).add(
                (parse_timestamp(cells["time"]), number(load))
            )
    expected = [
        (upload_id, seq, *reading)
        for upload_id, readings in series.items()
        for seq, reading in enumerate(
            sorted(readings, key=lambda r: (r[0], r[1] is None, r[1])), 1
        )
    ]
    assert_query_returns(ingestion.load_csv_ingest, spark, tables, expected)


def test_biopsy_csv_ingestion(spark, tables):
    expected = []
    for upload_id, cells in iter_complete_records(tables, "biopsy"):
        numbers = [
            number(cells[name]) for name in inspection.REQUIRED_COLUMNS["biopsy"]
        ]
        if None not in numbers:
            expected.append((upload_id, cells["sample_code"].strip(" "), *numbers[1:]))
    assert_query_returns(ingestion.biopsy_csv_ingest, spark, tables, expected)


def test_passenger_csv_ingestion(spark, tables):
    expected = []
    for upload_id, cells in iter_complete_records(tables, "passenger"):
        numeric_cells = [cells[name] for name in ("survived", "pclass", "age")]
        if all(is_blank(cell) or number(cell) is not None for cell in numeric_cells):
            text_cells = (cells.get(name) or None for name in ("full_name", "sex"))
            expected.append((upload_id, *text_cells, *map(number, numeric_cells)))
    assert_query_returns(ingestion.passenger_csv_ingest, spark, tables, expected)


def test_streamed_biopsy_files_are_scored_exactly_once(spark, job_tables):
    features, is_malignant = load_features_and_labels(job_tables)
    coefficients = plain.fit_logistic_regression(
        plain.standardise(features, features), is_malignant, c=1
    )
    expected = []
    for upload_id, cells in iter_complete_records(
        job_tables, "biopsy", ["sample_code", *BIOPSY_SCORE_COLUMNS]
    ):
        scores = [number(cells[name]) for name in BIOPSY_SCORE_COLUMNS]
        if None not in scores:
            p = plain.logistic_proba(
                plain.standardise(np.array(scores), features), coefficients
            )
            sample_code = cells["sample_code"].strip(" ") or None
            expected.append((upload_id, sample_code, *scores, p, 4 if p > 0.5 else 2))
    assert_query_returns(stream_biopsy_file_scoring, spark, job_tables, expected)


BIOPSY_HEADER = ",".join(inspection.REQUIRED_COLUMNS["biopsy"])


# The malformed files are synthetic test data.
@pytest.mark.parametrize(
    ("job", "dataset", "text", "reasons"),
    [
        (
            ingestion.ingest_load_files,
            "load",
            "Time,Power Load\n2015/1/1 0:00,1\nsoon,1\n2015/1/1 1:00,much\n1\n",
            ["unreadable time", "malformed cell", "ragged record"],
        ),
        (
            ingestion.ingest_biopsy_files,
            "biopsy",
            "\n".join(
                [BIOPSY_HEADER, *("1," * 10 + cell for cell in ("2", "?", "", "1O"))]
            ),
            ["missing cell", "missing cell", "malformed cell"],
        ),
        (
            ingestion.ingest_passenger_files,
            "passenger",
            "survived,pclass,sex,age\n1,1,male,3\n1,1,male,old\n",
            ["malformed cell"],
        ),
    ],
)
def test_folder_ingestion_quarantines_invalid_input_with_reason(
    spark, tmp_path, job, dataset, text, reasons
):
    (tmp_path / "in" / "site").mkdir(parents=True)
    for name, content in {
        "site/good.csv": text,
        "blank.csv": "\n",
        "other.csv": "x\n1",
    }.items():
        (tmp_path / "in" / name).write_text(content)
    accepted_df = job(
        read_folder_as_uploads(spark, f"{tmp_path}/in", dataset), f"{tmp_path}/out"
    )
    assert accepted_df.count() == 1
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "record_no", "reason"
    )
    actual_reasons = [
        reason.partition(":")[0] for _, reason in collect_sorted_rows(quarantine_df)
    ]
    assert actual_reasons == [*reasons, "empty file", "missing columns"]

"""Small test tables extended with hot keys and edge-case rows. All added values are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

Rows = list[dict]

NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)
RECEIVED_AT = datetime(2015, 8, 2)
HOT_FEEDER = 7
HOT_HOUR = datetime(2015, 7, 31, 20)

EDGE_CASE_TIMESTAMPS = (
    "2015/3/8 2:00",
    "2015-03-08 02:30:15",
    "2015/07/04 05:00",
    "  2015-07-04 06:00:00 ",
    "\t2015/7/4 7:00",
    "2015/7/4 8:00\n",
    "2015/7/4 24:00",
    "2015/7/4 9:00:00",
    "2015-7-4 10:00:00",
    "2015-07-04T11:00:00",
    "2015-07-04 12:00:00.5",
    "2015-07-04",
    "2015/2/29 0:00",
    "0000/1/1 0:00",
    "２０１５/7/4 1:00",
)
EDGE_CASE_NUMBERS = (
    "+3",
    "-2.5",
    "007",
    " ?",
    "  ",
    "1e1",
    "3.",
    ".5",
    "3\n",
    "\t3",
    "NaN",
    "1d",
    "٣",
)
EDGE_CASE_FILES = (
    ("load", None),
    ("load", "\ufeff"),
    ("load", "\n\r\n"),
    (
        "load",
        "\ufeff\n Power Load ,TIME,time\r\n1,2015/1/1 0:00,x\r\n\r\n,2015/1/1 0:00,\r\n",
    ),
    (
        "load",
        '"time","power_load"\n"2015/1/1 0:00"," 2.5 "\n2015-01-01 00:00:00,2.50\n \n""\n,',
    ),
    (
        "load",
        "time,power_load\n2015/1/1 0:00,nan\n2015/1/1 1:00, NaN\n2015/1/1 2:00,1,2",
    ),
    (
        "load",
        "time,power_load\r\n\r\n2015/1/1 0:00,1\r\n\n" + "2015/1/1 1:00,2\n" * 70_000,
    ),
    ("Load", "time,power_load\n2015/1/1 0:00,1\n"),
    ("other", 'a,,"B, C",É  È\n1,2,3.5,\n-4,+5,6,NaN\n'),
    (
        "passenger",
        'age,sex,pclass,survived,full_name\n1, Male ,2,1,"A ""B"",\r\n\nC"\nNaN,,,,""\n',
    ),
    ("passenger", "survived,pclass,sex,age\n1,1,female,?\n0,3.0,male, 7 \n"),
    (
        "passenger",
        f'survived,pclass,sex,age,full_name\n1,1,x,2,"{(chr(34) * 2 + "a,") * 20_000}"',
    ),
)


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    """Copy the tables to ``output_dir``, adding edge-case rows and shuffling the row order."""
    for name, build_rows in EDGE_CASE_BUILDERS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        rows += build_rows(rows)
        random.Random(0).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_empty_tables(source_dir: str, output_dir: Path) -> str:
    """Write empty tables with the source schemas to ``output_dir``."""
    for name in EDGE_CASE_BUILDERS:
        schema = pq.read_schema(f"{source_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)


def _make_reading(
    feeder_id: int, time: datetime | str, load: float | None, **overrides: object
) -> dict:
    row = {
        "feeder_id": feeder_id,
        "zone_id": 3,
        "reading_time": str(time),
        "power_load": load,
    }
    return row | {"received_at": RECEIVED_AT} | overrides


def _make_load_reading_rows(rows: Rows) -> Rows:
    hours = [HOT_HOUR + timedelta(hours=n) for n in range(-700, 100)]
    delays = random.Random(1).choices([0] * 9 + [500], k=len(hours))
    long_series = [
        _make_reading(
            HOT_FEEDER,
            time,
            500.0 + time.hour**2,
            received_at=time + timedelta(hours=delay),
        )
        for time, delay in zip(hours, delays)
    ]
    weeks = [RECEIVED_AT - timedelta(weeks=n) for n in range(70)]
    return [
        *long_series,
        *[_make_reading(HOT_FEEDER, HOT_HOUR, 1.5)] * 2_000,
        *[_make_reading(HOT_FEEDER, HOT_HOUR, n / 4, zone_id=2) for n in range(1_000)],
        *[_make_reading(HOT_FEEDER, hours[100], load) for load in NON_FINITE_VALUES],
        *[_make_reading(8, time, 1.0) for time in EDGE_CASE_TIMESTAMPS],
        _make_reading(9, "never", 1.0),
        _make_reading(10, HOT_HOUR, 4.0, zone_id=4),
        *[_make_reading(11, time, float(time.day), received_at=time) for time in weeks],
        _make_reading(11, weeks[-3] + timedelta(hours=1), 99.0),
    ]


def _make_outside_forecast_rows(rows: Rows) -> Rows:
    base_row = {"valid_at": HOT_HOUR, "issued_at": RECEIVED_AT}
    loads = (3.0, 4.0, 4.0, *NON_FINITE_VALUES)
    return [
        base_row | {"feeder_id": f, "forecast_load": v}
        for f in (HOT_FEEDER, 10)
        for v in loads
    ]


def _make_biopsy_rows(rows: Rows) -> Rows:
    base_row = next(
        row for row in rows if all(row.values()) and row["bare_nuclei"] == "1"
    )
    edge_cases = [base_row | {"bare_nuclei": text} for text in EDGE_CASE_NUMBERS]
    return [
        *[base_row] * 400,
        *edge_cases,
        base_row | {"diagnosis": 3},
        base_row | {"mitoses": -1},
    ]


def _make_passenger_rows(rows: Rows) -> Rows:
    overrides = [
        *[{"age": age} for age in NON_FINITE_VALUES],
        *[
            {"sex": text}
            for text in ("", "MALE", "a.b`c", "female ", "\U0001f600", "Ａ")
        ],
        {"survived": 2},
        {"pclass": None, "sex": "only without a class"},
        *[{"age": 30.0}] * 250,
    ]
    defaults = {"survived": 1, "pclass": 3, "sex": "male"}
    return [
        rows[0] | defaults | override | {"passenger_id": -n}
        for n, override in enumerate(overrides)
    ]


def _make_wine_assay_rows(rows: Rows) -> Rows:
    base_row = next(
        row for row in rows if all(v and math.isfinite(v) for v in row.values())
    )
    overrides = [
        *[{"ph": ph} for ph in NON_FINITE_VALUES],
        {"quality": 10},
        {"quality": -1},
        *[{}] * 320,
    ]
    return [
        base_row | override | {"assay_id": -n} for n, override in enumerate(overrides)
    ]


def _make_flower_specimen_rows(rows: Rows) -> Rows:
    point = [5.0, 3.0, 4.0, 1.0]
    specimens = [
        *[(point, n % 2) for n in range(330)],
        *[(point, None)] * 30,
        *[
            ([*point[:3], value], code)
            for value in NON_FINITE_VALUES
            for code in (1, None)
        ],
        *[([*point, 1.0], 1), ([], None), ([90.0, 0.0, 0.0, 0.0], None), (point, 9)],
    ]
    return [
        {"specimen_id": -n, "measurements": measurements, "species_code": code}
        for n, (measurements, code) in enumerate(specimens)
    ]


def _make_screening_score_rows(rows: Rows) -> Rows:
    scores = [
        {"score": score}
        for score in (*NON_FINITE_VALUES, -7.0, 9.0, 0.0, -0.0, 1e-300, 0.5)
    ]
    overrides = [
        fields | {"actual": actual, "model_id": -1}
        for fields in scores
        for actual in (0, 1, 2)
    ]
    edge_cases = [
        rows[0] | override | {"score_id": -n} for n, override in enumerate(overrides)
    ]
    return [*edge_cases, *[edge_cases[-2]] * 400]


def _make_grading_score_rows(rows: Rows) -> Rows:
    vectors = [
        *([0.2] * 5 + [v] for v in NON_FINITE_VALUES),
        [0.0] * 6,
        [-1.0, 2.0] * 3,
        [0.1] * 7,
        [],
    ]
    overrides = [
        {"proba": v, "actual": a, "model_id": -1} for v in vectors for a in (2, 3, 8, 9)
    ]
    return [
        *(
            rows[0] | override | {"score_id": -n}
            for n, override in enumerate(overrides)
        ),
        *rows[:1] * 300,
    ]


def _make_csv_upload_rows(rows: Rows) -> Rows:
    return [
        rows[0] | {"upload_id": -n, "dataset": dataset, "csv_text": text}
        for n, (dataset, text) in enumerate(EDGE_CASE_FILES)
    ]


EDGE_CASE_BUILDERS = {
    "load_readings": _make_load_reading_rows,
    "outside_forecasts": _make_outside_forecast_rows,
    "biopsies": _make_biopsy_rows,
    "passengers": _make_passenger_rows,
    "wine_assays": _make_wine_assay_rows,
    "flower_specimens": _make_flower_specimen_rows,
    "flower_species": lambda rows: [{"species_code": 5, "species_name": "never seen"}],
    "screening_scores": _make_screening_score_rows,
    "grading_scores": _make_grading_score_rows,
    "csv_uploads": _make_csv_upload_rows,
}

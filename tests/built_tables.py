"""A small synthetic dataset with many edge cases, skewed so one hub has a third of the rows."""

import csv
import io
import random
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from blocktime.domain import CARRIERS, CLOCK_COLUMNS
from blocktime.models.model import Model, build_logistic_model, init_network
from blocktime.models.store import model_to_dict
from blocktime.schemas import FLIGHT_REPORT_SCHEMA
from tests.builders import airport_line, build_zip
from tests.support import make_table, utc

AIRPORTS = [f"A{index:02}" for index in range(20)]
DAYS = [date(2023, 1, 1) + timedelta(days) for days in range(365)]
EDGE_CASE_STRINGS = [None, "", " AA", "aa", 'a,"b"', "two\nlines", "Ďď✈", "n/a", "930"]
EDGE_CASE_VALUES = {
    "string": EDGE_CASE_STRINGS,
    "double": [None],
    "date": [None],
    "int": [None, 1],
}


def _random_flight(rng: random.Random, index: int) -> dict:
    origin = AIRPORTS[0] if index % 3 == 0 else rng.choice(AIRPORTS)
    dest = rng.choice(AIRPORTS)
    carrier = rng.choice(CARRIERS)
    dep_delay = int(rng.expovariate(1 / 50)) / 2 - 10
    taxi_out = float(rng.randrange(5, 30))
    arr_delay = int(
        dep_delay + taxi_out + CARRIERS.index(carrier) - 30 + rng.gauss(0, 6)
    )
    scheduled_dep = rng.randrange(1440)
    block_time = 100
    wheels_off = scheduled_dep + dep_delay + taxi_out
    actual_arr = scheduled_dep + block_time + arr_delay
    minutes = [
        scheduled_dep,
        scheduled_dep + dep_delay,
        wheels_off,
        actual_arr - 5,
        scheduled_dep + block_time,
        actual_arr,
    ]
    flight = {
        "fl_date": rng.choice(DAYS),
        "carrier": carrier,
        "flight_number": str(index),
        "origin": origin,
        "dest": dest,
        "origin_airport_seq_id": origin,
        "dest_airport_seq_id": dest,
        **{
            name: f"{m % 1440 // 60:02.0f}{m % 60 // 1:02.0f}"
            for name, m in zip(CLOCK_COLUMNS, minutes)
        },
        "dep_delay": dep_delay,
        "taxi_out": taxi_out,
        "taxi_in": 5.0,
        "arr_delay": float(arr_delay),
        "distance": rng.uniform(50, 2500),
        "cancelled": 0,
        "diverted": 0,
    }
    for name, dtype in FLIGHT_REPORT_SCHEMA.items():
        if rng.random() < 0.01:
            flight[name] = rng.choice(EDGE_CASE_VALUES[dtype])
    return flight


def _random_archive(rng: random.Random, archive_id: int, flights: list[dict]) -> dict:
    buffer = io.StringIO()
    columns = rng.sample(list(FLIGHT_REPORT_SCHEMA), len(FLIGHT_REPORT_SCHEMA))
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerow(name.upper() for name in columns)
    writer.writerows(
        [flight[name] for name in columns] for flight in rng.choices(flights, k=150)
    )
    writer.writerows([[], ["too", "short"]])
    content = build_zip({"readme.html": "", "data/report.CSV": buffer.getvalue()})
    return {
        "archive_id": archive_id,
        "file_path": f"desk_{archive_id % 2}/report_2023_{['3', '11', '3', '03', '4'][archive_id % 5]}.zip",
        "fetched_at": utc(f"2024-01-0{rng.randint(1, 3)}"),
        # Some archives are deliberately truncated.
        "content": content[:-30] if archive_id % 7 == 0 else content,
    }


def _saved_model_row(name: str, epoch: int, model: Model) -> dict:
    model_dict = model_to_dict(model)
    vector_columns = ["carrier_vectors", "origin_vectors", "dest_vectors"]
    vectors = dict(zip(vector_columns, model_dict["vectors"] or [[]] * 3))
    return {"model_name": name, "epoch": epoch, **model_dict, **vectors}


def write_synthetic_tables(spark: SparkSession, output_dir: Path) -> None:
    """Write the input tables for the queries that have no SQL definition."""
    rng = random.Random(2023)
    flights = [_random_flight(rng, index) for index in range(9000)]
    ids = range(-(2**62), 2**62, 2**49)
    flags = [[True]] * 12 + [[False]] * 5 + [[True, True], [True, False], [None], []]
    deep_model = init_network("deep", 3).for_raw_numbers(
        np.zeros(3), np.array([20.0, 20, 1000])
    )
    tables = {
        "flights": [
            {"flight_id": key, **flight, "loaded_at": utc("2024-01-01")}
            for key, flight in zip(ids, flights)
        ],
        "modelvars": [
            {
                "row_id": key,
                **flight,
                "ontime": None if delay is None else int(delay < 15),
            }
            for key, flight, delay in zip(
                ids, flights, (f["arr_delay"] for f in flights)
            )
        ],
        "traindays": [
            {"fl_date": day, "is_train_day": flag}
            for day in [None, *DAYS]
            for flag in rng.choice(flags)
        ],
        "monthly_archives": [
            _random_archive(rng, archive_id, flights) for archive_id in range(24)
        ],
        "airport_lines": [
            {
                "line_no": line_no,
                "line_text": airport_line(code, str(72 + line_no), "-73"),
            }
            for line_no, code in enumerate(["header", *AIRPORTS[:-1]])
        ],
        "zone_cells": [
            {"lat_cell": 2 * latitude, "lon_cell": -146, "tz": "America/New_York"}
            for latitude in range(73, 90)
        ],
        "saved_models": [
            _saved_model_row("logistic", 0, build_logistic_model([3, -0.1, -0.1, 0])),
            _saved_model_row("deep_03", 3, deep_model),
        ],
    }
    for name, records in tables.items():
        pq.write_table(
            make_table(spark, name, records).toArrow(), output_dir / f"{name}.parquet"
        )

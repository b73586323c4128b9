import json

import pytest

from blocktime.cli import main
from blocktime.jobs.ingest import read_ingested_flights
from blocktime.jobs.networks import get_split_glob
from blocktime.streaming.delivery import read_topics
from tests.builders import build_zip
from tests.support import assert_rows


def test_labelled_table_to_prediction_end_to_end(spark, sample_dir, tmp_path):
    output_args = ["--output", str(tmp_path)]
    train, val = (get_split_glob(str(tmp_path), split) for split in ("train", "val"))
    request = {"DEP_DELAY": 90, "TAXI_OUT": 20, "DISTANCE": 500}
    request |= {"CARRIER": "UA", "ORIGIN": "ADW", "DEST": "GMH"}
    (tmp_path / "late.json").write_text(json.dumps(request, indent=2))

    main(["export-splits", "--source", sample_dir, *output_args])
    main(
        [
            "train-network",
            "--train",
            train,
            "--val",
            val,
            "--kind",
            "simple",
            *output_args,
        ]
    )
    model_path = f"{tmp_path}/model"
    main(
        [
            "predict",
            "--requests",
            f"{tmp_path}/late.json",
            "--model",
            model_path,
            *output_args,
        ]
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/predictions").select("cancel_meeting"),
        [(True,)],
    )

    main(["deploy", "--model", model_path, "--output", f"{tmp_path}/live"])
    input_args = ["--source", sample_dir, "--requests", f"{tmp_path}/late.json"]
    main(
        [
            "retrain",
            *input_args,
            "--models",
            f"{tmp_path}/live",
            "--run-id",
            "next",
            *output_args,
        ]
    )
    assert sorted(path.name for path in tmp_path.glob("live/versions/*")) == [
        "v1",
        "v2",
    ]


def test_ingest_loads_only_requested_months(spark, tmp_path):
    for month in (3, 4):
        (tmp_path / f"report_2023_{month}.zip").write_bytes(
            build_zip({"a.csv": "CARRIER\nAA\n"})
        )
    path_args = ["--archives", str(tmp_path), "--output", f"{tmp_path}/out"]
    main(["ingest", "--months", "2023-03", *path_args])
    assert_rows(
        read_ingested_flights(spark, f"{tmp_path}/out").select("month", "carrier"),
        [(3, "AA")],
    )


def test_downloads_to_splits_with_custom_table_name(spark, tmp_path):
    header = "FL_DATE,DEP_DELAY,TAXI_OUT,DISTANCE,ARR_DELAY,CANCELLED,DIVERTED\n"
    downloads = tmp_path / "downloads"
    output = f"{tmp_path}/out"
    downloads.mkdir()
    content = build_zip({"a.csv": header + "2023-03-01,1,2,3,4,0,0\n" * 200})
    (downloads / "_2023_3.zip").write_bytes(content)
    path_args = ["--archives", str(downloads), "--output", output]
    table_args = ["--labelled-table", "own"]
    main(["ingest-folder", *path_args])
    assert_rows(spark.read.parquet(f"{output}/files").select("flights"), [(200,)])
    main(["training-tables", *path_args, *table_args, "--run-id", "first"])
    main(["export-splits", "--source", output, *table_args, "--output", output])
    assert (
        spark.read.csv(f"{output}/splits", header=True)
        .select("split")
        .distinct()
        .count()
        == 3
    )


def test_stream_runs_to_completion_with_once_flag(spark, sample_dir, tmp_path):
    main(["stream-route", "--tables", sample_dir, "--once", "--output", str(tmp_path)])
    assert read_topics(spark, str(tmp_path)).select("topic").distinct().count() == 4


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("decision-table --output somewhere", "required: --source"),
        (
            "ingest --archives here --months 2023 --output there",
            "'2023' is not a month",
        ),
        (
            "ingest --archives here --months 2023-13 --output there",
            "'2023-13' is not a month",
        ),
    ],
)
def test_reports_invalid_arguments(capsys, command, complaint):
    with pytest.raises(SystemExit):
        main(command.split())
    assert complaint in capsys.readouterr().err

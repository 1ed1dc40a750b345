"""Small edge-case input tables. All content, including corrupt text, is synthetic test data."""

import io
import json
import math
import random
import zipfile
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import hour, write_table
from windrow.functions.naming import format_rate
from windrow.settings import MEASURED_COLUMNS, MODELLED_COLUMNS

# Three hourly ranges covering a month boundary and New York's DST transition (02:00 is skipped),
# with one missing hour and two off-the-hour timestamps.
TIMES = sorted(
    {
        start + timedelta(hours=offset)
        for start in (
            datetime(2024, 1, 17),
            datetime(2024, 1, 30),
            datetime(2024, 3, 6),
        )
        for offset in range(104)
    }
    - {datetime(2024, 3, 9, 22)}
    | {datetime(2024, 1, 18, 5, 30), datetime(2024, 1, 18, 7, 30)}
)
GRID = [(lat, lon) for lat in (0.25, 0.0, -0.25) for lon in (-0.25, 0.0, 0.25)][:-1]
TIED = (43.125, -0.375)
POLE = (90.0, 180.0)
EARLY_ONLY = (-90.0, -180.0)
LATE_ONLY = (0.5, 0.0)
POINTS = [*GRID, TIED, POLE, EARLY_ONLY, LATE_ONLY]
BASELINE_VALUES = {
    "t2m": 285,
    "u10": 0,
    "v10": 0,
    "msl": 101000,
    "sp": 95000,
    "d2m": 280,
}
INVALID_TIMESTAMPS = (
    None,
    "",
    "2024-02-30 01:00:00",
    "2024-1-20 01:00:00",
    "2024-01-20 01:00:00\n",
    "2024-01-20T01:00:00",
    " 2024-01-20 01:00:00",
    "２０２４-01-20 01:00:00",
    "2024-01-20 24:00:00",
)


def numbered(id_column: str, rows: list[dict], rng: random.Random) -> list[dict]:
    """Assign sequential IDs to the rows and return them in random order."""
    return rng.sample(
        [row | {id_column: row_id} for row_id, row in enumerate(rows, -3)], len(rows)
    )


def place(point: tuple[float, float], rng: random.Random) -> dict:
    jitter = rng.choice([0, 0, 2e-6, -3e-4]) if point in GRID else 0
    return {"latitude": point[0] + jitter, "longitude": point[1] - jitter}


def make_weather_values(rng: random.Random, time_index: int) -> dict:
    oscillation = 4 * math.sin(time_index / 9)
    values = {
        name: round(baseline + oscillation + rng.gauss(0, 1), 2)
        for name, baseline in BASELINE_VALUES.items()
    }
    return {
        name: None if rng.random() < 0.02 else value for name, value in values.items()
    }


def observations(rng: random.Random) -> list[dict]:
    rows = []
    for time_index, valid_time in enumerate(TIMES):
        for point in POINTS:
            is_missing = {EARLY_ONLY: time_index > 40, LATE_ONLY: time_index < 290}.get(
                point
            )
            if is_missing or rng.random() < 0.08:
                continue
            values = make_weather_values(rng, time_index)
            values |= {GRID[0]: {"u10": 0.1, "v10": 0.0}, GRID[1]: {"msl": None}}.get(
                point, {}
            )
            if time_index == 300:
                values["v10"] = None
            num_copies = (
                150
                if (time_index, point) == (295, GRID[4])
                else rng.choice([1] * 8 + [2, 3])
            )
            for _ in range(num_copies):
                static_fields = {
                    "z": rng.choice([None, -40.5, 12000.25]),
                    "lsm": rng.choice([None, 0.0, 1.0]),
                }
                loaded_at = valid_time + timedelta(
                    hours=rng.choice([2] * 6 + [30, 200])
                )
                rows.append(
                    {"valid_time": valid_time, "loaded_at": loaded_at}
                    | place(point, rng)
                    | values
                    | static_fields
                )
                if point != GRID[0] and rng.random() < 0.5:
                    values = values | {"u10": rng.choice([None, 1.5])}
    return numbered("obs_id", rows, rng)


def forecasts(rng: random.Random) -> list[dict]:
    first_val_init_time = TIMES[int(0.7 * (len(TIMES) - int(0.15 * len(TIMES)))) + 24]
    late_init_times = [
        *TIMES[-24:-8],
        TIMES[-1],
        datetime(2024, 3, 9, 22),
        datetime(2030, 1, 1),
    ]
    exports = [
        (model, init_time, range(14))
        for model in ("tuned", "base")
        for init_time in late_init_times
    ]
    exports.remove(("base", TIMES[-15], range(14)))
    exports += [
        (model, first_val_init_time, [1])
        for model in ("Tuned", "tuned ", "época_1", "z", "")
    ]
    rows = []
    for model, init_time, steps in exports:
        for step in steps:
            for point in [*POINTS, (10.0, 10.0)]:
                for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2])):
                    values = make_weather_values(rng, step)
                    if rng.random() < 0.05:
                        values[rng.choice(MODELLED_COLUMNS)] = rng.choice(
                            [math.nan, math.inf, -math.inf]
                        )
                    key = {"model_name": model, "init_time": init_time, "step": step}
                    key |= place(point, rng)
                    rows.append(
                        key | values | {"written_at": hour(rng.randrange(2000))}
                    )
    return numbered("forecast_id", rows, rng)


def point_records(rng: random.Random, observation_rows: list[dict]) -> list[dict]:
    rows = []
    for block_id in range(25):
        for line_no in range(1, 12):
            row = dict(rng.choice(observation_rows))
            row["valid_time"] = str(
                row["valid_time"] + timedelta(days=rng.choice([0] * 12 + [5]))
            )
            overrides = [
                {},
                {},
                {},
                {"sp": None},
                make_weather_values(rng, line_no),
                {"longitude": None},
            ]
            if block_id % 3 == 0:
                overrides += 3 * [{"valid_time": rng.choice(INVALID_TIMESTAMPS)}]
            row |= rng.choice(overrides)
            row |= {
                "block_id": block_id,
                "line_no": line_no,
                "received_at": hour(block_id),
            }
            rows += [row] * rng.choice([1, 1, 3])
    return rng.sample(rows, len(rows))


def static_points(rng: random.Random) -> list[dict]:
    rows = [
        place(point, rng)
        | {"z": rng.choice([-12.0, 9806.65, 20000.0]), "lsm": rng.choice([0.2, 0.5])}
        for point in [*POINTS[1:-2], *GRID[2:6]]
    ]
    return numbered("static_id", rows, rng)


def static_grids(rng: random.Random) -> list[dict]:
    axes = {"latitudes": [0.25, 0.0], "longitudes": [0.0, 0.25]}
    z = [[1.0, 2.0], [3.0, None]]
    mask = [[0.0, 1.0], [0.5, 0.5]]
    rows = [
        {
            "latitudes": [0.0, 7.0],
            "longitudes": [0.25, None],
            "z": [[9.0, 9.0]] * 2,
            "lsm": mask,
        },
        axes | {"z": z, "land_sea_mask": mask},
        {
            "latitudes": [5.0, 5.001],
            "longitudes": [5.0, 4.999],
            "z": z,
            "lsm": mask,
            "land_sea_mask": [],
        },
        {"latitudes": [], "longitudes": [1.0], "z": [], "lsm": []},
        axes | {"lsm": mask},
        axes | {"z": z},
        axes | {"z": [[1.0, 2.0], [3.0]], "lsm": mask},
        axes | {"z": z, "lsm": [[1.0, 1.0], None], "land_sea_mask": mask},
    ]
    return numbered("grid_id", rows, rng)


def make_zip_archive(members: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text.encode("latin-1"))
    return buffer.getvalue()


def point_downloads(rng: random.Random) -> list[dict]:
    header = ",".join(["valid_time", "latitude", "longitude", *MEASURED_COLUMNS])
    valid_csv = f"{header}\n2024-04-01 00:00:00,0.25,0,1,2,3,4,5,6\n{TIMES[0]},0,0,1,2,3,4,5,6\n"
    malformed_csv = (
        "# año, 2024\r\n\r\nu10,longitude,latitude,valid_time,sp\r\n"
        "n/a,-0.0003,0.2501,2024-04-01 00:00:00,1e3 # revisión\r\n   \r\n"
        "1d,0,0.25,2024-04-01 01:00:00\r\n7,0,0.25,2024-04-01 01:00:00,NaN\r\n"
        "1,0,0.25,no time at all,1,1\r\ninf,,0.25,2024-04-01 02:00:00,1e999\r\n"
        ".5,9,43.875,2024-04-01 02:00:00,0x10"
    )
    extra_time_column_csv = (
        "time,valid_time,latitude,longitude\n,bad,1,1\n00:00,2024-04-02 00:00:00,1,1\n"
    )
    archives = [
        make_zip_archive({"a.csv": valid_csv}),
        make_zip_archive(
            {"readme.txt": "x", "B.CSV": malformed_csv, "c.csv": valid_csv}
        ),
        make_zip_archive({"t.csv": extra_time_column_csv}),
        make_zip_archive({"bad.csv": f"{valid_csv}2024-02-30 00:00:00,,\n,1,1"}),
        make_zip_archive({"untimed.csv": "latitude,longitude\n1,1"}),
        make_zip_archive({"header.csv": header}),
        make_zip_archive({"nothing.csv": ""}),
        make_zip_archive({"readme.txt": valid_csv}),
        make_zip_archive({"a.csv": valid_csv})[:-30],
        make_zip_archive({"a.csv": valid_csv}).replace(b"0.25", b"0.75"),
        b"",
        None,
    ]
    request = {
        "latitude": 0.0,
        "longitude": 0.0,
        "block_start": date(2024, 4, 1),
        "block_end": date(2024, 4, 2),
    }
    rows = [
        request | {"fetched_at": hour(rng.randrange(99)), "zip_bytes": data}
        for data in archives
    ]
    return numbered("download_id", rows, rng)


def station_payloads(rng: random.Random) -> list[dict]:
    def encode_body(charset: str, *reports) -> bytes:
        return json.dumps(reports, ensure_ascii=False).encode(charset)

    report = {
        "station": "A",
        "name": "Peña € ",
        "day": "2024-01-18",
        "lat": -0.125,
        "lon": 0.125,
        "wind": 3,
    }
    responses = [
        (
            "text/plain",
            encode_body(
                "iso-8859-15", report, report | {"day": "2024-01-19", "temp": 1.5}
            ),
        ),
        (
            "Application/JSON; Charset= UTF-8 ",
            encode_body("utf-8", report | {"wind": 9}, report | {"wind": 4.5}),
        ),
        (
            "text/plain;charset=x;charset=utf-16",
            encode_body("utf-16", report | {"station": "a"}, 7, None, [report]),
        ),
        (
            "text/plain",
            encode_body(
                "iso-8859-15",
                report | {"station": "B", "wind": True, "name": 5, "lat": "1"},
            ),
        ),
        (
            "text/plain",
            encode_body(
                "iso-8859-15", report | {"station": 5}, report | {"day": "2024-02-30"}
            ),
        ),
        (
            "text/plain;charset=utf-8",
            encode_body("iso-8859-15", report | {"station": "C"}),
        ),
        ("text/plain;charset=hex", b"5b5d"),
        ("text/plain;charset=", b"[]"),
        ("text/plain", b" [] "),
        ("text/plain", b"[] []"),
        ("text/plain", b"[NaN]"),
        ("text/plain", b""),
        ("text/plain", b"null"),
        ("text/html", b"[]"),
        (None, b"[]"),
        (None, None),
    ]
    rows = [
        {"content_type": content_type, "body": body, "fetched_at": hour(0)}
        for content_type, body in responses
    ]
    return numbered("payload_id", rows, rng)


def run_plans(rng: random.Random) -> list[dict]:
    rows = [
        {
            "experiment_id": experiment_id,
            "phase": phase,
            "learning_rate": learning_rate,
            "max_epochs": rng.choice([0, 4, 25, 25]),
            "forecast_hours": rng.choice([1, 1, 6, 6, 500]),
            "min_delta": rng.choice([0.0, 0.25, -0.25]),
        }
        for experiment_id in range(4)
        for phase in rng.sample(["fase1", "fase2", "fase3", "extra"], 4 - experiment_id)
        for learning_rate in rng.sample([1e-4, 9.7e-5, 1.5e-4, 2.5e-5, 0.25, 4e-7], 3)
    ]
    return numbered("run_id", rows, rng)


def make_file_record(
    rng: random.Random, experiment_id: int, path: str, **extra_fields
) -> dict:
    modified_at = hour(rng.randrange(4))
    return {
        "experiment_id": experiment_id,
        "file_path": path,
        "modified_at": modified_at,
    } | extra_fields


def run_folder(plan: dict) -> str:
    return f"{plan['phase']}/lr_{format_rate(plan['learning_rate'])}"


def epoch_files(rng: random.Random, plans: list[dict]) -> list[dict]:
    metric_names = [
        "val/loss",
        "train/loss",
        "val/rmse_step_1",
        "val/rmse_step_01",
        "val/_step_2",
        "lr",
        "val/",
        "val/a_step_x",
        "train/a_step_1_step_2",
        "val/7",
    ]
    rows = []
    for plan in plans[3:]:
        for epoch in rng.sample(range(120), rng.choice([1, 8, 40])):
            header = ",".join(rng.sample(metric_names, len(metric_names) - 1))
            cells = [
                rng.choice(
                    [str(rng.randrange(12) / 4)] * 12 + ["", "inf", "-inf", "nan", "x"]
                )
                for _ in metric_names
            ]
            values = ",".join(cells[: rng.choice([3, 9, 9, 9, 10])])
            text = rng.choice(
                [f"{header}\n{values}", f"{header}\r\n{values}\r\n"] * 6
                + [None, "", f"{header}\n"]
            )
            file_name = rng.choice(
                ["metricas.csv"] * 12 + ["metricas.csv.bak", "Metricas.csv"]
            )
            path = f"training/{run_folder(plan)}/epoch_{epoch:0{rng.choice([1, 2, 3])}}/{file_name}"
            rows.append(
                make_file_record(rng, plan["experiment_id"], path, csv_text=text)
            )
    return numbered("file_id", rows, rng)


def batch_logs(rng: random.Random) -> list[dict]:
    rows = [
        {
            "run_id": rng.choice([0, 1, 2, 3, 4, 999]),
            "epoch": rng.choice([0, 7, 123]),
            "batch_idx": rng.randrange(3),
            "batch_rows": rng.choice([0, 0, 1, 2]),
            "metric": rng.choice(
                ["val/loss", "val/rmse_step_1", "train/loss", "Val/loss", "lr"]
            ),
            "metric_value": rng.choice(
                [rng.random()] * 8 + [None, math.nan, math.inf, -math.inf]
            ),
            "logged_at": hour(0),
        }
        for _ in range(400)
    ]
    rows = numbered("log_id", rows, rng)
    return rows + rows[:50]


def checkpoint_files(rng: random.Random, plans: list[dict]) -> list[dict]:
    file_names = ["completed.txt"] * 4 + [
        "last.ckpt",
        "last-v1.ckpt",
        "model-01-2.50.ckpt",
        "model-02-2.5.ckpt",
        "model-03-10.0.ckpt",
        "model-04-1e-05.ckpt",
        "model-05-nan.ckpt",
        "model-e=6-loss=1.5.ckpt",
        "model-07-0.1-v1.ckpt",
        "model-08-0.2.ckpt.ckpt",
        "Model-09-0.1.CKPT",
        "3.ckpt",
        "año.ckpt",
    ]
    folders = [
        (plan["experiment_id"], f"checkpoints/{run_folder(plan)}/") for plan in plans
    ]
    folders += [
        (0, ""),
        (0, "checkpoints/elastic/"),
        (folders[0][0], f"{folders[0][1]}old/"),
    ] * 3
    rows = [
        make_file_record(rng, experiment_id, folder + file_name)
        for experiment_id, folder in folders
        for file_name in rng.choices(file_names, k=rng.randrange(7))
    ]
    return numbered("file_id", rows, rng)


def result_files(rng: random.Random) -> list[dict]:
    metric_names = [
        "rmse_tuned",
        "rmse_base",
        "rmse_persist",
        "mae_tuned",
        "rmse_clima",
    ]
    rows = []
    for file_index in range(24):
        header = rng.sample(["step", *rng.sample(metric_names, 4)], 5)
        choices_by_column = {
            "step": ["1", "2", "3", "12", "1.5", ""],
            "rmse_persist": ["0"] if file_index == 5 else ["2"],
        }
        default_choices = [str(round(rng.uniform(1, 2), 3)) for _ in range(9)] + [
            "",
            "inf",
            "80",
        ]
        lines = [
            [
                rng.choice(choices_by_column.get(name, default_choices))
                for name in header
            ]
            for _ in range(file_index * 3)
        ]
        lines = [header, *(line[: rng.choice([2, 5, 5, 5])] for line in lines), header]
        text = rng.choice(["\n", "\r\n"]).join(map(",".join, lines))
        path = rng.choice(
            ["results/a.csv", "results/b.csv"] * 3
            + ["results/old/a.csv", "results/a.CSV"]
        )
        rows.append(
            make_file_record(
                rng, file_index % 7, path, csv_text=None if file_index == 3 else text
            )
        )
    rows += [
        rows[-1],
        rows[-2] | {"experiment_id": 8},
        make_file_record(rng, 9, "results/summary.png"),
    ]
    return numbered("file_id", rows, rng)


def make_network_weights(rng: random.Random) -> dict:
    def random_tensor(*shape: int) -> list:
        return [
            random_tensor(*shape[1:]) if shape[1:] else rng.gauss(0, 0.3)
            for _ in range(shape[0])
        ]

    state_scaling = {
        "center": [285.0, 0.0, 0.0, 101000.0],
        "spread": [10.0, 5.0, 5.0, 900.0],
    }
    static_scaling = {
        "center": [3000.0, 0.5, 0.0, 0.0, 0.0],
        "spread": [4000.0, 0.5, 30.0, 1.0, 1.0],
    }
    layers = {
        "w1": random_tensor(16, 13),
        "b1": random_tensor(16),
        "w2": random_tensor(4, 16),
        "b2": random_tensor(4),
    }
    input_scaling = {
        name: 2 * state_scaling[name] + static_scaling[name] for name in state_scaling
    }
    return input_scaling | layers | {"unit": [1.0, 0.5, 0.5, 50.0]}


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    observation_rows = observations(rng)
    plans = run_plans(rng)
    tables = {
        "observations": observation_rows,
        "forecasts": forecasts(rng),
        "point_records": point_records(rng, observation_rows),
        "point_downloads": point_downloads(rng),
        "static_points": static_points(rng),
        "static_grids": static_grids(rng),
        "station_payloads": station_payloads(rng),
        "run_plans": plans,
        "batch_logs": batch_logs(rng),
        "epoch_files": epoch_files(rng, plans),
        "checkpoint_files": checkpoint_files(rng, plans),
        "result_files": result_files(rng),
    }
    tables["pretrained_networks"] = [
        {"network_id": n} | make_network_weights(rng) for n in (4, 9, -1)
    ]
    tables["checkpoint_weights"] = [
        {"file_id": file["file_id"]} | make_network_weights(rng)
        for file in tables["checkpoint_files"]
        if rng.random() < 0.9
    ]
    for name, rows in tables.items():
        write_table(folder, name, rows)
    return str(folder)

"""Generate a small edge-case dataset. All rows, including malformed ones, are synthetic."""

import json
import random
from datetime import datetime, timedelta

from isohyet.schemas import CALENDAR_FEATURES, FEATURES
from tests.support import NAN, append_parquet_file, day

REQUIRED_VALUES = {
    "tmax": 31.5,
    "tmin": 18.0,
    "prcp": 0.0,
    "latitude": -1.25,
    "longitude": 36.75,
}

STATIONS = [
    ("KEM00000001", -1.25, 36.75, 1624.0, "", "HILL, UPPER", "GSN", "", "63740"),
    ("KEM00000002", 23.0, 10.0, -999.9, "NB", "SÃO CRÊTE", "", "", ""),
    ("KEM00000003", -10.0, 30.0, None, "NB", "SILENT", "", "", ""),
    ("ZAM00000001", -35.0, -18.0, 3.0, None, "CORNER", "", "HCN", ""),
    ("EGM00000001", 37.0, 52.0, 12.0, "", "CORNER", "", "", ""),
    ("GHM00000001", 0.0, 9.9, 12.0, "wa", "SILENT", "", "", ""),
    ("QQM00000001", 37.1, 0.0, 5.0, "WA", "OUTSIDE", "", "", ""),
    ("QQM00000002", None, 0.0, 5.0, "WA", "NOWHERE", "", "", ""),
    ("QQM00000003", NAN, 0.0, 5.0, "", None, None, None, None),
    ("é", 5.0, 20.0, 5.0, "É", "SHORT ID", "", "", ""),
]
BAD_DATES = [
    None,
    "",
    "20230230",
    "2023-01-01",
    "2024061",
    "202406150",
    "00000000",
    "00000101",
]
BAD_DATES += [
    "2023011 ",
    " 2023011",
    "+2023011",
    "20231301",
    "２０２３０１０１",
    "20230101\n",
]
ELEMENTS = ["TMAX", "TMIN", "PRCP"] * 6 + [
    "TAVG",
    "SNWD",
    "AWND",
    "tmax",
    "PRCP ",
    "",
    None,
]

MALFORMED_LINES = [
    "",
    "   ",
    "\t",
    ",,,,,,,",
    "STATION,DAY,KIND,AMOUNT,M,Q,S,TIME",
    "KEM00000001;20230101;TMAX;287;;;S;",
    "KEM00000001,20230",
    '"KEM00000001","20230101",TMAX,"1,2",\\,,S,',
    "#KEM00000001,20230101,TMAX,1,,,S,0700,RESENT,2",
    "KEM00000001,20230101,PRCP,0,,,S,0700" * 4000,
    *(
        f"KEM00000002,20240229,TMIN,{value},, ,S,0700"
        for value in (
            "x",
            "3.5",
            " 12",
            "12 ",
            "+12",
            "007",
            "-0",
            "99999999999",
            "-2147483648",
        )
    ),
]


def format_station_line(
    station_id, latitude="", longitude="", elevation="", state="", name="", *flags
):
    gsn, hcn, wmo = flags or ("", "", "")
    return (
        f"{station_id:11} {latitude:>8} {longitude:>9} {elevation:>6} {state:2} {name:30}"
        f" {gsn:3} {hcn:3} {wmo:5}"
    )


STATION_LINES = [
    format_station_line(*STATIONS[0]),
    format_station_line(
        "KEM00000002", "n/a", "10.0", "", "NB", "SÃO  CRÊTE 𝛼"
    ).rstrip(),
    format_station_line("NEW00000001", "+1.5", ".5", "NaN", "", "FIRST"),
    format_station_line(
        "NEW00000001", "+1.5", ".5", "inf", "", "SECOND", "GSN", "", "00042"
    ),
    format_station_line("", "1.0", "2.0"),
    "SHORT",
    "",
]


def observations(rng: random.Random, count: int, station_ids: list) -> list[tuple]:
    def generate_date_string():
        if rng.random() < 0.05:
            return rng.choice(BAD_DATES)
        return f"{day(rng.randint(-30, 70)):%Y%m%d}"

    rows = [
        (
            rng.choice(station_ids),
            generate_date_string(),
            rng.choice(ELEMENTS),
            rng.choice(
                [None, 600, 601, -900, -901, 550, 551, -200, -201]
                + [*range(-20, 400, 7)]
            ),
            rng.choice([None, "", "T"]),
            rng.choice([None] * 8 + ["", " ", "I", "O"]),
            rng.choice([None, "S"]),
            rng.choice([None, "0700"]),
        )
        for _ in range(count)
    ]
    return rows + rows[: count // 10]


def station_days(rng: random.Random) -> list[tuple]:
    def make_reading(value):
        return rng.choice([None, NAN]) if rng.random() < 0.06 else round(value, 1)

    rows = []
    for station_id, latitude, longitude, *_ in STATIONS:
        temp_anomaly = 0.0
        for day_number in range(-40, rng.choice([-37, 60, 120])):
            temp_anomaly = 0.9 * temp_anomaly + rng.gauss(0, 2)
            if rng.random() < 0.93:
                values = (
                    30 + temp_anomaly,
                    12 + temp_anomaly,
                    max(0.0, rng.gauss(1, 6)),
                )
                rows.append(
                    (
                        station_id,
                        day(day_number),
                        latitude,
                        longitude,
                        *map(make_reading, values),
                    )
                )
    rng.shuffle(rows)
    return rows


def labelled_days(rng: random.Random) -> list[dict]:
    rows = []
    for example_id in range(150):
        row = {name: rng.randint(1, 4) for name in CALENDAR_FEATURES}
        row |= {name: rng.gauss(10, 5) for name in FEATURES if name not in row} | {
            "latitude": 0.1
        }
        if example_id % 12 == 0:
            row[rng.choice(FEATURES[:-3])] = rng.choice([None, NAN])
        label = rng.choice([0] * 8 + [1, 1, 2, 4, None, 7, -1])
        key = {
            "example_id": example_id,
            "station_id": "KEM00000001",
            "date": day(example_id),
        }
        rows.append(key | row | {"extreme_event": label})
    singleton_class_row = rows[1] | {"example_id": 998, "extreme_event": 3}
    return [*rows, singleton_class_row, rows[2] | {"example_id": 999}]


def model_scores(rng: random.Random) -> list[tuple]:
    def make_probabilities(max_weight):
        weights = [rng.randint(0, max_weight) for _ in range(4)] + [1]
        return [weight / sum(weights) for weight in weights]

    labels = [0, 0, 1, 2, 3, 4, 5, None]
    cases = [("coarse", rng.choice(labels), make_probabilities(3)) for _ in range(99)]
    cases += [
        ("fine/v=2", rng.choice([0, 0, 2]), make_probabilities(10**6))
        for _ in range(99)
    ]
    cases += [
        ("", 1, [0.1, 0.4, 0.4, 0.05, 0.05]),
        ("", -1, [0.0, -0.0, 1.0, 0.0, 0.0]),
    ]
    cases += [("Coarse", 6, [0.2] * 5)]
    invalid_vectors = (
        None,
        [],
        [0.5, 0.5],
        [0.2] * 6,
        [NAN] + [0.25] * 4,
        [None] + [0.25] * 4,
    )
    cases += [("broken", 0, probabilities) for probabilities in invalid_vectors]
    return [
        (
            row_id,
            model_name,
            rng.choice([None, "v1"]),
            "KEM00000001",
            day(1),
            label,
            probabilities,
        )
        for row_id, (model_name, label, probabilities) in enumerate(cases)
    ]


def score_requests() -> list[tuple]:
    feature_maps = [
        REQUIRED_VALUES,
        None,
        {},
        REQUIRED_VALUES | {"extra": NAN},
        REQUIRED_VALUES | {"season": None},
    ]
    feature_maps += [
        {"tmax": 1.0, "latitude": 0.0},
        {"TMAX": 1.0},
        dict.fromkeys(reversed(FEATURES), 2.5),
    ]
    requests = [
        (station_id, features)
        for station_id in ("KEM00000001", "", None)
        for features in feature_maps
    ]
    return [
        (n, datetime(2025, 1, 1) - timedelta(n % 5), *row)
        for n, row in enumerate(requests)
    ]


def batch_bodies() -> list[tuple]:
    def make_body(*items):
        return json.dumps({"predictions": list(items)})

    valid = {"station_id": "KEM00000001", "features": REQUIRED_VALUES}
    valid_json = json.dumps(valid)
    bodies = [
        None,
        "",
        "null",
        "[]",
        "7",
        "{}",
        make_body(),
        make_body(valid)[:-3],
        json.dumps(make_body(valid)),
    ]
    bodies += [make_body(valid), make_body(*[valid] * 1000), make_body(*[valid] * 1001)]
    bodies += [
        make_body(valid) + suffix
        for suffix in (" \n", " x", "}", ",1", ",1]", make_body(valid))
    ]
    bodies += [
        json.dumps({"predictions": value}) for value in (None, valid, f"[{valid_json}]")
    ]
    bodies += [json.dumps({"Predictions": [valid]}), make_body(valid).replace('"', "'")]
    bodies += [
        json.dumps({"note": 'é "x" {', "predictions": [valid | {"id": [1]}]}, indent=2)
    ]
    bodies += [make_body(valid, None, 7, valid_json, [valid], {})]
    bodies += [
        make_body(
            *(valid | {"station_id": s} for s in (7, None, True, "", ' é\t"\\', ["a"]))
        )
    ]
    bodies += [
        make_body(
            *(valid | {"features": f} for f in (None, [], {}, "{}", {"tmax": 1}, 3))
        )
    ]
    values = ("31.5", None, True, [1], {"a": 1}, 10**30, 1e-300, -0.0, 1.5e300)
    bodies += [
        make_body(
            *(
                valid | {"features": REQUIRED_VALUES | {"extra": value}}
                for value in values
            )
        )
    ]
    bodies += [make_body(valid | {"features": REQUIRED_VALUES | {"tmax": NAN}})]
    bodies += [f'{{"predictions": [], "predictions": [{valid_json}]}}']
    bodies += [make_body(valid).replace('{"tmax"', '{"tmax": "first", "tmax"')]
    bodies += [make_body(valid).replace('"features"', '"station_id": 7, "features"')]
    return [
        (batch_id, datetime(2025, 1, 1), body) for batch_id, body in enumerate(bodies)
    ]


def tables() -> dict[str, list]:
    rng = random.Random(7)
    station_ids = [row[0] for row in STATIONS if row[5] != "SILENT"] + [
        "UNLISTED001",
        "kem00000001",
        None,
    ]
    archive_rows = observations(rng, 3000, [*station_ids, ""])
    archive_rows += [
        ("KEM00000001", "20230105", "TMAX", value % 300) for value in range(1500)
    ]
    archive_rows += [
        ("QQM00000001", "20240229", "TMIN", value) for value in (2**31 - 1, -(2**31))
    ]
    landing_rows = observations(rng, 400, [*station_ids[:2], "NEW00000001", None])
    lines = [
        ",".join("" if field is None else str(field) for field in row)
        for row in landing_rows
    ]
    lines = [line for line in lines if "\n" not in line] + MALFORMED_LINES
    cells = [(-1.225, 36.775), (23.025, 10.025), (-34.975, -17.975), (-0.025, -0.025)]
    rain = [None, NAN, -9999.0, 0.0, 0.0] + [
        round(rng.expovariate(0.2), 2) for _ in range(20)
    ]
    return {
        "observations": archive_rows,
        "stations": STATIONS,
        "observation_lines": [
            (rng.choice([2021, 2023, 2024, 2025]), line) for line in lines
        ],
        "station_lines": [(line,) for line in STATION_LINES],
        "station_days": station_days(rng),
        "rain_grid": [
            (day(n), *cell, rng.choice(rain)) for cell in cells for n in range(-60, 50)
        ],
        "labelled_days": labelled_days(rng),
        "score_requests": score_requests(),
        "batch_bodies": batch_bodies(),
        "model_scores": model_scores(rng),
        "country_names": [
            ("KE", "Kenya"),
            ("ZA", "South Africa"),
            ("eg", "Lower case"),
        ],
    }


def write(data_dir: str, empty: bool = False) -> str:
    """Write each table as two Parquet files, with no rows if ``empty`` is set."""
    for name, rows in tables().items():
        for file_rows in (rows[::2], rows[1::2]):
            append_parquet_file(data_dir, name, [] if empty else file_rows)
    return data_dir

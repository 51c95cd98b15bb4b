"""Generators for a small edge-case dataset. All text, valid or malformed, is synthetic."""

from __future__ import annotations

import random
from datetime import date, timedelta

from tests.support import utc_timestamp

NAN, INFINITY = float("nan"), float("inf")
WELL_IDS = ["W01", "W02", "W03", "w01", "W01 ", " ", "Ｗ04", "W\U0001f6e2", 'W"5,x']
EDGE_CASE_DATES = [
    *(
        None,
        "",
        " ",
        "pendiente",
        "2025",
        "2025-06",
        "2025-02-29",
        "31/05/2025",
        "2025-13-01",
    ),
    *("2025-6-1", " 2025-06-02 ", "2025-06-03T", "2025-06-04 at\nnoon", "2025-06-05x"),
    "2025-06-061",
    *(
        "\t2025-06-07",
        "+2025-06-08",
        "02025-06-09",
        "0000-01-01",
        "2000-01-01",
        "2024-02-29",
    ),
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "NaN",
        "Infinity",
        "-inf",
        "12,5",
        "s/d",
        "1d",
        "0x1p3",
        "1e999",
        "1e",
        ".",
    ),
    *(
        "1_0",
        "5\n",
        "５",
        " 7.5 ",
        "+3",
        "-4.25",
        "125E-1",
        ".5",
        "6.",
        "0",
        "-0",
        'a "b",\nc',
    ),
]
UPLOAD_TEXTS = [
    *(
        "",
        "",
        "\N{BOM}",
        "\n\r\n",
        "fecha,precio_usd_bbl",
        'po"zo_id,fecha\nC1,2025-01-01\n',
    ),
    "\N{BOM}pozo_id,fecha\r\nC1,2025-01-01\r\n\r\nC1,2025-01-01\r\nC2\r\nC3,2025-1-2\r",
    '\n" POZO_ID ",Nota,nota,,horas\n"C,""4""","a ""b""",second,x, 7 \n"",,second,,\n,,,,\n',
    'fecha,gas_m3\n"2025-01-01"x,1\n"2025-01-01,1\n2025-01-01,1,2\n \n2025-01-02,"1,5"\n',
    "big,small,ratio,dia,blank\n9223372036854775808,-9223372036854775808,1e3,2025-1-1T,\n",
    'pozo_id,nota\nC5,"' + 'long, ""quoted"" ' * 4000 + '"\n\N{BOM}C6,ñ\n',
    "pozo_id,opex_usd\nC7,1\n",
    "pozo_id,opex_usd\nC7,1\n",
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    runs = _make_run_rows(rng)
    readings = _make_daily_rows(rng, [(20, 90), (9_000, 90_000), (0, 30)])
    folders = ("production", "costs", "prices", "other")
    tables = {
        "production_feed": readings + _make_skewed_rows(rng),
        "cost_feed": _make_daily_rows(rng, [(500, 7_500), (0, 60)])
        + _make_drilling_cost_rows(),
        "price_feed": _make_price_rows(rng),
        "cost_plan": _make_plan_rows(rng),
        "csv_uploads": [
            (f"f{index}", folders[index % 4], utc_timestamp("2025-01"), text)
            for index, text in enumerate(UPLOAD_TEXTS)
        ],
        "model_runs": runs,
        "run_metrics": _make_metric_rows(rng, [run[0] for run in runs]),
        "issued_forecasts": _make_forecast_rows(rng),
    }
    revisions = rng.choices(
        [*tables["cost_plan"], *_make_plan_rows(rng)], k=2 * len(tables["cost_plan"])
    )
    tables["cost_plan_revisions"] = [
        (index, *row, utc_timestamp(f"2025-0{index % 3 + 1}"))
        for index, row in enumerate(revisions)
    ]
    return tables


def _random_landing_metadata(rng: random.Random, day: date) -> tuple:
    delay = timedelta(days=rng.choice([1, 1, 1, 1, 0, -1, 5, 35, 36, 90, 366]))
    return rng.choice(["a.csv", "B.csv", "é.csv"]), utc_timestamp(str(day + delay))


def _random_number_string(rng: random.Random, low: float, high: float) -> str | None:
    use_edge_case = rng.random() < 0.1
    return (
        rng.choice(EDGE_CASE_NUMBERS)
        if use_edge_case
        else f"{rng.uniform(low, high):.2f}"
    )


def _make_daily_rows(rng: random.Random, ranges: list[tuple[int, int]]) -> list[tuple]:
    rows = []
    for well_index, well_id in enumerate(
        [*WELL_IDS, None, "", f"only in {len(ranges)}"]
    ):
        missing_month, null_month, zero_month = rng.sample(range(3, 16), 3)
        for offset in range(
            30 * max(0, well_index - 3), 290 - 40 * (well_index % 3 == 2)
        ):
            day = date(2025, 3, 1) + timedelta(days=offset)
            row_count = (
                0 if day.month == missing_month else rng.choice([0, 1, 1, 1, 1, 2, 3])
            )
            for _ in range(row_count):
                raw_date = (
                    rng.choice(EDGE_CASE_DATES) if rng.random() < 0.03 else str(day)
                )
                overrides = {null_month: None, zero_month: "0"}
                measures = [
                    overrides.get(day.month, _random_number_string(rng, *bounds))
                    for bounds in ranges
                ]
                rows.append(
                    (well_id, raw_date, *measures, *_random_landing_metadata(rng, day))
                )
    rows.append(
        (
            f"undated in {len(ranges)}",
            None,
            *["1"] * len(ranges),
            "a.csv",
            utc_timestamp("2025-11"),
        )
    )
    return rows + rows[:50]


def _make_skewed_rows(rng: random.Random) -> list[tuple]:
    """Return rows for a single hot key (well, day) that makes up a third of the feed."""
    return [
        (
            "W01",
            "2025-05-05",
            *(_random_number_string(rng, 1, 2) for _ in range(3)),
            "a.csv",
            utc_timestamp("2025-05-05"),
        )
        for _ in range(1000)
    ]


def _make_drilling_cost_rows() -> list[tuple]:
    return [
        (well_id, "2025-03-01", "1", "60000", "a.csv", utc_timestamp("2025-01"))
        for well_id in WELL_IDS
    ]


def _make_price_rows(rng: random.Random) -> list[tuple]:
    quotes = [
        (
            f"2025-{month}-{day}",
            f"{rng.uniform(35, 125):.2f}",
            "p",
            utc_timestamp(f"2025-{month:02}-20"),
        )
        for month in (3, 4, 6, 7, 8, 9, 10, 11, 12)
        for day in (2, 2, 15)
    ]
    late_quotes = [
        ("2025-04-01", "s/d"),
        ("2025-07-01", "0"),
        ("2025-08-01", "81.25"),
        (None, "70"),
    ]
    return quotes + [
        (*quote, "late.csv", utc_timestamp("2025-11-01")) for quote in late_quotes
    ]


def _make_plan_rows(rng: random.Random) -> list[tuple]:
    days = [
        None,
        date(2024, 2, 1),
        date(2025, 6, 1),
        date(2025, 6, 30),
        date(2025, 12, 1),
    ]
    days += [date(2025, 6, 10), date(2025, 12, 18), date(2025, 12, 19)]
    return [
        (
            well_id,
            day,
            rng.choice([None, -5.0, 900.5, 4000.0]),
            rng.choice([None, 0.0, 30.0]),
        )
        for well_id in (None, 0, 1, 1, 2, -5, 1234)
        for day in days
    ]


def _make_run_rows(rng: random.Random) -> list[tuple]:
    run_names = ["rf_regression_oil_next", "RF_regression_oil_next", None]
    experiments = [
        (1, 30, run_names, "FINISHED"),
        (2, 260, run_names[1:], "FINISHED"),
        (3, 4, run_names, "KILLED"),
    ]
    return [
        (
            f"run{experiment_id}_{run_index:03}",
            experiment_id,
            rng.choice(names),
            rng.choice([status, status, "FAILED"]),
            utc_timestamp(f"2025-0{rng.randint(1, 4)}"),
            None,
            rng.choice([None, 400]),
            rng.choice([None, f"models/{run_index}"]),
        )
        for experiment_id, run_count, names, status in experiments
        for run_index in range(run_count)
    ]


def _make_metric_rows(rng: random.Random, run_ids: list[str]) -> list[tuple]:
    return [
        (
            rng.choice([*run_ids, "unknown"]),
            rng.choice(["rmse", "rmse", "RMSE", "auc", "f1", "mae"]),
            float(rng.choice([NAN, -INFINITY, rng.randint(1, 40), rng.randint(3, 11)])),
            utc_timestamp(f"2025-0{rng.randint(5, 6)}"),
        )
        for _ in range(1500)
    ]


def _make_forecast_rows(rng: random.Random) -> list[tuple]:
    rows = [
        (
            run_id,
            well_id,
            utc_timestamp(f"2025-{month:02}"),
            rng.choice(
                [None, NAN, INFINITY, 0.0, *(rng.uniform(0, 2000) for _ in range(2))]
            ),
            rng.choice([None, NAN, 0.0, 0.25, 0.5, 0.5, 0.75, 0.75]),
            utc_timestamp(f"2025-12-0{issue_day}"),
        )
        for run_id in ("a", "b", "c")
        for well_id in [*WELL_IDS, "unknown"]
        for month in range(3, 12)
        for issue_day in (1, 2)
        if rng.random() < (0.02 if run_id == "c" else 0.7)
    ]
    return rows + rows[::5]

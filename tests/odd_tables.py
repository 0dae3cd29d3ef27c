"""Edge-case rows to append to the sample tables. All names and corrupted values are synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import get_sample_dir

NULL_AND_NON_FINITE = [None, math.nan, math.inf, -math.inf]
EDGE_CASE_STRINGS = [
    "",
    " ",
    "-",
    "NA",
    "n.a",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
    "\\N",
    "Ünï 😀",
]
FIRST_SUNDAY = date(2021, 1, 3)
STREAM_SOURCE_TABLES = {
    "order_ledger": "orders",
    "mix_panel": "panel",
    "prediction_log": "predictions",
}


def _make_order_rows(rng: random.Random) -> list[dict]:
    def make_row(**overrides) -> dict:
        price = round(rng.uniform(50, 400), 2)
        defaults = {
            "order_no": "1",
            "invoice_no": "2",
            "line_no": 1,
            "quantity": "2",
            "business_unit": "Export",
        }
        defaults |= {
            "ledger_date": f"{rng.randint(1, 9)}/{rng.randint(1, 3)}/2022",
            "channel": "Direct",
        }
        defaults |= {
            "customername": "Big Buyer",
            "sku": "HOT 1",
            "unit_cost": price - 20,
            "unit_price": price,
        }
        return (
            defaults
            | {"selling_cost": 2 * price - 40, "selling_price": 2 * price, "gp": 40.0}
            | overrides
        )

    number_strings = [
        " 12 ",
        "-3",
        "+5",
        "1\n",
        "\t1",
        "1.0",
        "9" * 18,
        "9" * 19,
        "١٢",
        "",
        None,
    ]
    date_strings = [
        " 7/3/2022 ",
        "29/02/2024",
        "29/02/2023",
        "1/13/2022",
        "1/1/22",
        "1/1/0000",
        "2022-01-01",
        None,
    ]
    return [
        {},
        *[make_row() for _ in range(700)],
        *[make_row(unit_price=100.0, selling_price=200.0)] * 100,
        *[make_row(order_no=text) for text in number_strings],
        *[make_row(quantity=text) for text in number_strings[:6]],
        *[make_row(ledger_date=text) for text in date_strings],
        *[
            make_row(customername=text, sales_person=text)
            for text in [*EDGE_CASE_STRINGS, None]
        ],
        *[make_row(sku=text) for text in [*EDGE_CASE_STRINGS, None, "\thot\u00a0 1."]],
        *[
            make_row(unit_price=value, gp=value, unit_cost=-0.0)
            for value in NULL_AND_NON_FINITE
        ],
        make_row(
            quantity="1",
            unit_cost=2.5,
            selling_cost=1.5,
            business_unit="Only Once",
            gp=None,
        ),
    ]


def _make_product_rows() -> list[dict]:
    return [
        {"sku": " hot  1", "brand": "First", "color": "NA", "ext_color": "Red"},
        {"sku": "HOT-1", "brand": "Second", "technology": "5G"},
        *[{"sku": text, "brand": text} for text in [*EDGE_CASE_STRINGS, None]],
    ]


def _make_panel_rows(rng: random.Random) -> list[dict]:
    def make_row(market: str, week_offset: int, **overrides) -> dict:
        media = {
            name: rng.choice([0, 1, 1]) * 10.0 * rng.randint(1, 9000)
            for name in ("tv", "radio", "social")
        }
        defaults = {
            "market": market,
            "week_start": FIRST_SUNDAY + timedelta(weeks=week_offset),
            "paid_search": 50.0 * (week_offset % 7),
        }
        defaults |= {
            "pos_qty": float(rng.randint(500, 3000)),
            "sales_dollars": 9000.0,
            "holiday": week_offset % 2,
        }
        return (
            defaults
            | media
            | {"price": rng.uniform(3, 8), "rival_price": 5.0, "coverage": 70.0}
            | overrides
        )

    return [
        *[
            make_row("long history", i, **({"tv": None} if i % 9 == 0 else {}))
            for i in range(-1100, 100)
        ],
        *[make_row("restated", 3) for _ in range(300)],
        *[make_row("constant", i, tv=0.1, radio=0.0, pos_qty=700.1) for i in range(12)],
        *[
            make_row("", i, tv=value, pos_qty=value, promo_type="NA")
            for i, value in enumerate(NULL_AND_NON_FINITE)
        ],
        *[
            make_row("it's_market['x']", 2 * i, radio=-50.0, pos_qty=quantity)
            for i, quantity in enumerate([0.0, -5.0, 900.0])
        ],
        {"market": "empty", "week_start": FIRST_SUNDAY},
    ]


def _make_airing_rows(rng: random.Random) -> list[dict]:
    def make_row(channel: str | None, day_offset: int, **overrides) -> dict:
        defaults = {
            "channel": channel,
            "air_date": date(2023, 10, 2) + timedelta(day_offset),
            "channel_slot": "13-15",
        }
        return (
            defaults
            | {"genre": "Drama", "duration": 90.0, "tvr": round(rng.random(), 3)}
            | overrides
        )

    release_dates = [
        "2020-02-30",
        "2020-2-3",
        " 2020-02-03",
        "2020-02-03T10:00",
        "0000-01-01",
        "2020-02-29",
    ]
    return [
        {},
        *[
            make_row("flat", day, tvr=0.1)
            for day in range(30)
            for _ in range(1 + day % 3)
        ],
        *[make_row("sparse", 3 * day) for day in range(29)],
        *[make_row("just too short", day) for day in range(27)],
        *[
            make_row("silent", day, tvr=value, duration=value)
            for day, value in enumerate(NULL_AND_NON_FINITE)
        ],
        *[make_row(text, 1, title=text) for text in [*EDGE_CASE_STRINGS, None]],
        *[
            make_row("undated", 0, air_date=None, release_date=text)
            for text in release_dates
        ],
    ]


def _make_prediction_rows() -> list[dict]:
    def make_row(
        model: str,
        task: str,
        actual: float | None,
        predicted: float | None,
        **overrides,
    ) -> dict:
        defaults = {
            "model_name": model,
            "task": task,
            "data_split": "test",
            "segment": "phones",
            "unit_cost": 10.0,
        }
        return (
            defaults
            | {
                "scored_at": datetime(2024, 1, 1, 23, 59),
                "actuals": actual,
                "prediction": predicted,
            }
            | overrides
        )

    return [
        *[
            make_row("zeros", "regression", 0.0, prediction)
            for prediction in (-1.0, 0.0, 1.0)
        ],
        *[
            make_row("other split", "regression", -200.0, -100.0, data_split=name)
            for name in (None, "full", "holdout")
        ],
        *[
            make_row("unusable", task, value, value)
            for task in ("regression", "binary")
            for value in NULL_AND_NON_FINITE
        ],
        make_row("undated", "regression", 200.0, 260.0, scored_at=None, segment=None),
        *[
            make_row("one class", "binary", 1.0, score)
            for score in (0.0, 0.5, 0.5, 1.0, 1.5)
        ],
        *[
            make_row("all tied", "binary", label, 0.25)
            for label in (0.0, 1.0, 1.0, 2.0)
        ],
        make_row("one case", "multiclass", 1.0, 2.0),
        *[make_row("one code", "multiclass", 3.0, 3.0)] * 3,
    ]


def make_edge_case_rows() -> dict[str, list[dict]]:
    """Return edge-case rows keyed by table name. IDs are assigned later; other omitted columns default to null."""
    rng = random.Random(0)
    incomes = [*NULL_AND_NON_FINITE, -1.0, 0.0, 1.5, 3.0, 6.0]
    terms = [
        "intercept_market['it's_market['x']']",
        "tv_market['']",
        "radio_market['constant']",
        "tv_market[']",
        "sd",
    ]
    return {
        "order_ledger": _make_order_rows(rng),
        "product_master": _make_product_rows(),
        "mix_panel": _make_panel_rows(rng),
        "tv_ratings": _make_airing_rows(rng),
        "prediction_log": _make_prediction_rows(),
        "media_spend": [
            {},
            *[
                {"channel": name, "amount": value}
                for name in ("radio", "x")
                for value in NULL_AND_NON_FINITE
            ],
        ],
        "mix_coefs": [{"term": "intercept", "beta": 9.0}, {"term": "TV", "beta": 9.0}],
        "market_coefs": [
            {"term": "tv_market['empty']", "beta": math.inf},
            *[{"term": t, "beta": 0.01} for t in terms],
        ],
        "baseline_rules": [{"term": "price", "baseline_action": "min"}, {}],
        "housing_blocks": [
            {},
            *[
                {"median_income": x, "households": 0.0, "median_house_value": x}
                for x in incomes
            ],
        ],
        "passenger_list": [
            {},
            *[
                {"survived": y, "age": x, "fare": 1e4}
                for y in (0, 1, None)
                for x in NULL_AND_NON_FINITE
            ],
        ],
    }


def write_edge_case_tables(output_dir: Path) -> str:
    """Write the shuffled sample and edge-case rows of each table, plus source files for the streaming jobs."""
    for name, rows in make_edge_case_rows().items():
        sample = pq.read_table(f"{get_sample_dir()}/{name}.parquet")
        rows_with_ids = [
            {sample.column_names[0]: 1_000_000 + i} | row for i, row in enumerate(rows)
        ]
        combined = pa.concat_tables(
            [sample, pa.Table.from_pylist(rows_with_ids, sample.schema)]
        )
        combined = combined.take(
            random.Random(1).sample(range(len(combined)), len(combined))
        )
        pq.write_table(combined, output_dir / f"{name}.parquet")
        if name in STREAM_SOURCE_TABLES:
            stream_dir = (
                output_dir / "arriving" / f"{STREAM_SOURCE_TABLES[name]}.parquet"
            )
            stream_dir.mkdir(parents=True)
            for part in range(3):
                pq.write_table(
                    combined.take(list(range(part, len(combined), 3))),
                    stream_dir / f"{part}.parquet",
                )
    return str(output_dir)

"""Generate a small synthetic retail dataset that covers edge cases and malformed rows."""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.building import HEADER, day, make_invoice_line

DAYS = 150
SKUS = (
    "007",
    "7",
    "a",
    "A",
    'B,"7" É',
    "#1",
    "null",
    "x\\y",
    "\U0001f9c0",
    "Ａ",
    "two\nlines",
)

_LINE_COLUMNS = (
    "invoice_no sku description quantity invoice_date unit_price customer_id country"
)
_EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.0)
_EDGE_CASE_QUANTITIES = ("6 pcs", "6d", "NaN", "1e3", " 2", "+2", ".5")
_EDGE_CASE_DATES = (
    None,
    "",
    " \t",
    "soon",
    "31/2/2020",
    "2/30/2020",
    "13/13/2020",
    "2-13-2020",
    "1-2-20",
    "2020-1-7",
    "2020-01-07 9:00",
    "7/1/2020 24:00",
    "7/1/2020 9:60",
    "7/1/2020 9:00:60",
    "7/1/2020  9:00",
    "7/1/202",
    "0/1/2020",
    "1/1/0000",
    "٧/١/2020",
)


def write_edge_case_dataset(output_dir: Path) -> None:
    rng = random.Random(7)
    lines = _make_invoice_lines(rng)
    tables = {
        "invoice_lines": _table(lines, _LINE_COLUMNS),
        "invoice_feed": _table(
            _make_feed_rows(rng), f"line_id sent_at {_LINE_COLUMNS}"
        ),
        "invoice_files": _table(
            _make_export_files(lines), "file_name arrived_at payload"
        ),
        "forecast_log": _table(
            _make_forecast_rows(rng),
            "run_id sku sale_date sales predicted baseline unit_price",
        ),
        "stage_scores": _table(
            _scores(rng),
            "run_id sku sale_date split sales prob_nz prob_hi hi_a hi_b lo",
        ),
        "tracked_runs": _table(
            _make_run_records(), "run_id run_name started_at params metrics artifacts"
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")


def _table(rows: list[tuple], columns: str) -> pa.Table:
    return pa.table(list(map(list, zip(*rows))), names=columns.split())


def _format_date_randomly(value: date, rng: random.Random) -> str:
    formats = ["%d/%m/%Y", "%d/%m/%y 7:05", "%d-%m-%Y 17:40:09", " %Y-%m-%d 00:00\t"]
    if value.day > 12:
        formats += ["%m/%d/%Y 23:59:59", "%m/%d/%y"]
    return value.strftime(rng.choice(formats))


def _make_sale_line(sku: str, day_offset: int, rng: random.Random) -> tuple:
    return make_invoice_line(
        invoice_no=rng.choice(["1", " 2", "c3", "A4", "", None]),
        sku=rng.choice([sku, f"\xa0{sku}　", f" {sku}\n"]),
        description=rng.choice(["MUG ", '7" BOWL, RED', "", None]),
        quantity=rng.choice(
            [0.5, 1.0, 1.0, 2.0, 5.0, 6.0, 24.0, 1 + 300 * rng.random()]
        ),
        invoice_date=_format_date_randomly(day(day_offset), rng),
        unit_price=rng.choice([1.1, 1.1, 1.1, 1.1, 1.3, 2.9]),
        country=rng.choice(["Averland", " averland", " ", None]),
    )


def _make_invalid_lines() -> list[tuple]:
    return [
        *[make_invoice_line(sku=sku) for sku in (None, "", "\xa0\t")],
        *[make_invoice_line(invoice_date=text) for text in _EDGE_CASE_DATES],
        *[make_invoice_line(invoice_no=invoice_no) for invoice_no in ("C9", "\tC")],
        *[make_invoice_line(quantity=value) for value in _EDGE_CASE_NUMBERS],
        *[make_invoice_line(unit_price=value) for value in _EDGE_CASE_NUMBERS],
        (None,) * 8,
    ]


def _make_invoice_lines(rng: random.Random) -> list[tuple]:
    sale_days = {
        sku: [
            offset for offset in range(2, DAYS) if rng.random() < 0.3 + sku_index / 16
        ]
        for sku_index, sku in enumerate(SKUS)
    }
    sale_days |= {
        "only day one": [0],
        "one day short": range(40, 69),
        "just enough": range(3, 33),
        "launched late": range(DAYS - 40, DAYS),
        "one early sale": [50, *range(DAYS - 35, DAYS - 2)],
    }
    sales = [
        _make_sale_line(sku, offset, rng)
        for sku, days in sale_days.items()
        for offset in days
    ]
    duplicates = [make_invoice_line(invoice_date=day(70).isoformat())] * (
        len(sales) // 2
    )
    return sales + duplicates + _make_invalid_lines() * 2


def _make_feed_rows(rng: random.Random) -> list[tuple]:
    skus = [*SKUS, "new"]
    lines = [
        _make_sale_line(rng.choice(skus), offset, rng) for offset in range(-3, DAYS + 4)
    ]
    lines += [
        _make_sale_line("one day short", 100, rng),
        *[make_invoice_line(quantity=9e4)] * 3,
        *_make_invalid_lines(),
    ]
    # The first night spans the daylight saving time gap in New York.
    start = datetime(2021, 3, 14)
    feed = [(n, start + timedelta(minutes=7 * n), *row) for n, row in enumerate(lines)]
    return feed + feed[::5] + feed[:1] * 80


def _make_export_files(lines: list[tuple]) -> list[tuple]:
    def to_csv(rows: list, **dialect) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, **dialect).writerows(rows)
        return buffer.getvalue()

    columns = HEADER.split(",")
    rows = [row for row in lines if "\n" not in (row[1] or "")]
    valid_line = "1,A,MUG,2,7/1/2020,1.5,007,Averland"
    long_description = 'a long, ""quoted"" note ' * 5_000
    edge_case_lines = [
        "",
        " ",
        f"{valid_line},extra",
        "1,A,MUG",
        '1,A,"MUG,2,7/1/2020,1.5,007,Averland',
        '1,A,"MUG"S,2,7/1/2020,1.5,007,Averland',
        '1,A,7" MUG,2,7/1/2020,1.5,007,Averland',
        '"1","A","""","2","7/1/2020","1.50","",',
        '1,A,"C:\\",2,7/1/2020,1.5,007,\\',
        "1,A,M\rUG\x85,2,7/1/2020,1.5,007,Averland",
        ",,,,,,,",
        f'1,A,"{long_description}",2,7/1/2020,1.5,007,Averland',
        *[f"1,A,MUG,{text},7/1/2020,1.5,," for text in _EDGE_CASE_QUANTITIES],
    ]
    contents = [
        to_csv([columns, *rows]),
        to_csv(
            [columns[::-1], *[row[::-1] for row in rows[:50]]], quoting=csv.QUOTE_ALL
        ),
        "\n".join([HEADER, valid_line, *edge_case_lines, valid_line]),
        "Quantity,Till,UnitPrice,InvoiceDate,StockCode,InvoiceNo,Quantity\n3,9,2,7/1/2020,A,1,4\n",
        "",
        "\n",
        HEADER,
        f"\n{HEADER}\n{valid_line}\n",
        f"{valid_line}\n{valid_line}\n",
        f'"{HEADER}\n{valid_line}\n',
        f"{HEADER.lower()}\n{valid_line}\n",
    ]
    arrived_at = datetime(2021, 1, 1)
    payloads = [
        text.encode("iso-8859-1", "replace") for text in [*contents, contents[2]]
    ]
    return [
        (f"shop [{i}]+.csv", arrived_at, payload) for i, payload in enumerate(payloads)
    ]


def _maybe_inject_edge_case(value: float, rng: random.Random) -> float | None:
    return rng.choice(_EDGE_CASE_NUMBERS) if rng.random() < 0.03 else value


def _random_units(rng: random.Random) -> float:
    return rng.choice([0.0] * 6 + [0.5, 1.0, 5.0, 5.01, 15.0, 30.0, 60.0, 60.01])


def _make_forecast_rows(rng: random.Random) -> list[tuple]:
    days_by_run = {"0123": range(0, 420, 9), "1e5": range(20), "a/b=c": range(10, 30)}
    rows = []
    for run_id, days in days_by_run.items():
        for sku_index, sku in enumerate([*SKUS, "", " padded ", '"', "cr\r\nlf"]):
            for offset in days:
                predicted = (
                    0.0
                    if sku_index % 3 == 0
                    else _random_units(rng) * rng.choice([1, 1.37])
                )
                clean_values = (
                    _random_units(rng),
                    predicted,
                    4.5,
                    rng.choice([0.2, 2.55]),
                )
                logged_values = [
                    _maybe_inject_edge_case(value, rng) for value in clean_values
                ]
                rows.append((run_id, sku, day(offset), *logged_values))
    rows += [("no sales", "A", day(offset), 0.0, 0.0, 0.0, 1.0) for offset in range(3)]
    rows.append(("", "A", day(0), 10.0, 12.0, 3.0, 5.0))
    rows.append(("unusable", "A", day(0), None, 1.0, 1.0, 1.0))
    return rows + rows[::7] + rows[:1] * 500


def _scores(rng: random.Random) -> list[tuple]:
    splits_by_run = {
        "both": ("val", "test", "VAL"),
        "untested": ("val",),
        "untuned": ("test",),
    }
    rows = []
    for run_id, splits in splits_by_run.items():
        for sku in SKUS:
            for offset in range(24):
                clean_values = (
                    _random_units(rng),
                    rng.randrange(41) / 40,
                    rng.randrange(11) / 10,
                    *[rng.uniform(-1, 4) for _ in range(2)],
                    rng.uniform(-2, 7),
                )
                scores = [_maybe_inject_edge_case(value, rng) for value in clean_values]
                rows.append(
                    (run_id, sku, day(offset), splits[offset % len(splits)], *scores)
                )
    rows.append(("all tie", "A", day(0), "val", 0.0, 0.01, 0.5, 1.0, 1.0, 1.0))
    return rows + rows[::7] + rows[:1] * 300


def _make_run_records() -> list[tuple]:
    def make_entries(*pairs: tuple) -> list[dict]:
        return [{"name": name, "value": value} for name, value in pairs]

    early = datetime(2021, 1, 1)
    late = datetime(2021, 2, 1)
    duplicate_metrics = make_entries(
        ("mae", 9.0), ("loss", 1.0), (None, 2.0), ("mae", 8.0), ("loss", None)
    )
    return [
        (
            "0123",
            "nightly",
            early,
            make_entries(("n_skus", "0"), ("seed", None)),
            [*duplicate_metrics, None],
            ["a"],
        ),
        ("1e5", None, late, None, None, None),
        ("a/b=c", "tie", late, [], make_entries(("MAE", 1.0)), []),
        ("unusable", "newest", datetime(2021, 3, 1), [], duplicate_metrics, []),
    ]

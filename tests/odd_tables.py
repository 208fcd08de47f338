"""Small synthetic retail tables with a high density of edge cases.

Values are drawn from small sets, so nulls, ties, duplicates, overlaps and same-day cases occur in every
combination. The data is skewed: one store accounts for a third of all messages and receipts.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from dimledger import FAR_FUTURE
from dimledger.retail.model import CALLABLE_TABLES, LEGACY_OPEN_END, RUN_DATE

TABLES = (
    *CALLABLE_TABLES,
    *("load_runs", "store_batches", "stage_lines", "store_receipts", "load_requests"),
    *("store_snapshot_v2", "store_delta_v2", "receipt_uploads"),
)

STORE_IDS = [f"S{i}" for i in range(150)] + ["s1", "S1 ", "", "\U0001f3ec", "Ａ"]
LOCATIONS = [
    None,
    "",
    "NULL",
    "York",
    "York",
    "York",
    "york",
    "York ",
    "Crépy",
    "Crépy",
    "\U0001f3ec",
    "Ａ",
]
VALUES = [None, 0, -5, 7, 7, 7, 700, 2**63 - 1]
DAYS = sorted(
    anchor - timedelta(days=offset)
    for anchor in (
        date(2020, 1, 2),
        date(2021, 10, 27),
        date(2022, 1, 2),
        date(2022, 7, 2),
        RUN_DATE,
    )
    for offset in range(4)
)
RAW_FIELD_VALUES = (
    [*STORE_IDS, "NULL", "null", "TOOLONG", "\U0001f3ec" * 5],
    ["York", "", "NULL", "null", '""', '"a', " ", "x" * 100, "x" * 101, "a\rb"],
    [
        "7",
        "7",
        "+007",
        "-0",
        "",
        "NULL",
        " 7",
        "7.0",
        "1e3",
        "٧",
        str(2**63),
        str(-(2**63)),
    ],
    ["", "surplus"],
)
PRICE_VALUES = {
    "price": [None, Decimal("1.50")],
    "tax_rate": [None, float("nan"), 0.0, -0.0],
    "on_promo": [None, True],
    "facings": [None, 3],
    "shelf_text": [None, "", "a"],
    "remark": [None, "a"],
    "tags": [None, [], [None], ["a", "b"], ["b", "a"]],
    "pack": [None, {"units": None, "unit": None}, {"units": 1, "unit": "kg"}],
    "reviewed_at": [None, datetime(2022, 1, 1), datetime(2022, 1, 1, microsecond=1)],
}


def write_tables(
    output_dir: Path, template_dir: Path, tables: dict[str, list[dict]]
) -> Path:
    """Write all retail tables as Parquet using the schemas in `template_dir`. Omitted tables are written empty."""
    for name in TABLES:
        schema = pq.read_schema(template_dir / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return output_dir


class EdgeCaseTableGenerator:
    """Generate seeded random rows for the retail tables.

    With `loadable`, each key has at most one current version, so loads are accepted despite overlaps.
    """

    def __init__(self, seed: int, loadable: bool) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.loadable = loadable

    def build(self) -> dict[str, list[dict]]:
        price_history, price_snapshot = self.prices()
        return {
            "store_history": self.store_history(),
            "store_snapshot": self.batch(110),
            "store_delta": self.batch(60),
            "legacy_history": self.with_copies([self.legacy_row() for _ in range(500)]),
            "load_runs": self.runs(),
            "store_batches": self.batches(),
            "store_feed": self.with_copies(
                [self.message(feed_id) for feed_id in range(900)]
            ),
            "store_receipts": self.with_copies(
                [self.receipt(receipt_id) for receipt_id in range(900)]
            ),
            "stage_lines": self.lines(),
            "price_history": price_history,
            "price_snapshot": price_snapshot,
            "load_requests": [self.request(request_id) for request_id in range(-2, 28)],
            "store_snapshot_v2": self.with_formats(self.batch(110)),
            "store_delta_v2": self.with_formats(self.batch(60)),
            "receipt_uploads": [self.upload(upload_id) for upload_id in range(900)],
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 5)
        self.random.shuffle(rows)
        return rows

    def state(self, store_id: str | None) -> dict:
        use_defaults = self.random.random() < 0.5
        location, value = (
            ("York", 7) if use_defaults else (self.pick(LOCATIONS), self.pick(VALUES))
        )
        return {"store_id": store_id, "location": location, "value": value}

    def busy_store(self) -> str | None:
        return self.pick(
            [
                STORE_IDS[0],
                self.pick([None, "nowhere", *STORE_IDS[:20]]),
                self.pick(STORE_IDS),
            ]
        )

    def batch(self, size: int) -> list[dict]:
        return [
            self.state(store_id) for store_id in self.random.sample(STORE_IDS, size)
        ]

    def intervals(self, open_ends: list[date | None], max_starts: int) -> list[tuple]:
        starts = [None] * (self.random.random() < 0.15) + sorted(
            self.random.sample(DAYS, self.random.randint(0, max_starts))
        )
        ends = [
            self.pick([day, day, self.pick(DAYS)]) - timedelta(days=1)
            for day in [*starts[1:], RUN_DATE]
        ]
        for _ in range(self.pick([0, 1, 1] if self.loadable else [0, 1, 2])):
            ends[self.pick([-1, -1, self.random.randrange(len(ends))])] = self.pick(
                open_ends
            )
        return list(zip(starts, ends))

    def store_history(self) -> list[dict]:
        return [
            self.state(store_id)
            | {
                "start_date": start,
                "end_date": end,
                "active_flag": self.pick(["Y", "N", None]),
            }
            for store_id in STORE_IDS
            for start, end in self.intervals(
                [None, FAR_FUTURE], self.pick([2, 4, len(DAYS)])
            )
        ]

    def legacy_row(self) -> dict:
        return self.state(self.busy_store()) | {
            "start_date": self.pick([None, date(1901, 1, 1), date(2023, 1, 1), *DAYS]),
            "end_date": self.pick(
                [None, None, FAR_FUTURE, LEGACY_OPEN_END, date(5000, 1, 1), *DAYS]
            ),
            "active_flag": self.pick(["Y", "N", "y", None]),
        }

    def runs(self) -> list[dict]:
        refresh_types = [
            "DELTA",
            " Full ",
            "full",
            "ful",
            "FULL",
            "delta",
            "full",
            "Full",
        ]
        return [
            {
                "run_id": run_id,
                "run_date": RUN_DATE + timedelta(days=offset),
                "refresh_type": refresh_type,
            }
            for run_id, offset, refresh_type in zip(
                range(-1, 7), [0, 0, 0, 2, 1, 2, 3, 3], refresh_types
            )
        ]

    def batches(self) -> list[dict]:
        batches = {run_id: self.batch(90) for run_id in (-1, 0, 1, 2, 6, 99)}
        batches[3] = self.with_copies(
            [self.state(self.busy_store()) for _ in range(90)]
        )
        batches[4] = [*self.batch(5), self.state(None)]
        return [
            row | {"run_id": run_id} for run_id, rows in batches.items() for row in rows
        ]

    def moment(self, days: list[date]) -> datetime:
        offset = timedelta(
            hours=self.pick([0, 1, 2, 23]),
            microseconds=self.pick([0, 0, 1, 3_599_999_999]),
        )
        return datetime.combine(self.pick(days), datetime.min.time()) + offset

    def message(self, feed_id: int) -> dict:
        days = [RUN_DATE + timedelta(days=offset) for offset in (-1, 0, 1, 4)]
        changed_at = self.pick(
            [None, self.moment(DAYS), self.moment(days), self.moment(days)]
        )
        return self.state(self.busy_store()) | {
            "feed_id": feed_id,
            "changed_at": changed_at,
            "received_at": self.moment(days),
        }

    def receipt(self, receipt_id: int) -> dict:
        return {
            "receipt_id": receipt_id,
            "store_id": self.busy_store(),
            "sold_at": self.moment(DAYS) if self.random.random() < 0.9 else None,
            "amount": self.pick([None, Decimal("-2.50"), Decimal("9999999999.99")]),
        }

    def with_formats(self, rows: list[dict]) -> list[dict]:
        return [
            row | {"store_format": self.pick([None, "", "kiosk", "kiosk", "Kiosk"])}
            for row in rows
        ]

    def upload(self, upload_id: int) -> dict:
        days = [RUN_DATE + timedelta(days=offset) for offset in range(6)]
        sold_at = self.pick(
            [None, self.moment(DAYS), self.moment(days), self.moment(days)]
        )
        upload = {
            "upload_id": upload_id,
            "sold_at": sold_at,
            "uploaded_at": self.moment(days),
        }
        return self.receipt(self.random.randrange(700)) | upload

    def lines(self) -> list[dict]:
        def generate_line() -> str:
            csv_line = ",".join(
                map(self.pick, RAW_FIELD_VALUES[: self.pick([1, 2, 3, 3, 3, 4])])
            )
            return (
                self.pick(["", "  ", "\t", ",,"])
                if self.random.random() < 0.1
                else csv_line
            )

        duplicate_lines = [generate_line() for _ in range(40)]
        lines_by_file = {
            "a.csv.gz": ["", *(generate_line() for _ in range(200))],
            "_b *[1]%20+.csv": duplicate_lines,
            "c/d:e.csv.gz": duplicate_lines,
            "reordered.csv.gz": duplicate_lines[::-1],
            "header_only.csv.gz": ["Store_ID,Location,Value"],
        }
        return [
            {"file_name": name, "line_no": position * step - 7, "line_text": text}
            for step, (name, file_lines) in zip(
                (1, 1, 30_000, 2, 1), lines_by_file.items()
            )
            for position, text in enumerate(file_lines)
        ]

    def prices(self) -> tuple[list[dict], list[dict]]:
        versions, snapshot = [], []
        for product_id in range(250):
            key = {
                "store_id": self.busy_store() or "S1",
                "product_id": product_id // 2,
                "min_qty": product_id % 2,
            }
            price = key | {"channel": "web", "currency": "EUR"}
            price |= {
                column: self.pick(values) for column, values in PRICE_VALUES.items()
            }
            versions += [
                price | {"valid_from": start, "valid_to": end}
                for start, end in self.intervals([None], 4)
            ]
            if self.random.random() < 0.8:
                column = self.pick(list(PRICE_VALUES))
                snapshot.append(price | {column: self.pick(PRICE_VALUES[column])})
        return versions, snapshot

    def request(self, request_id: int) -> dict:
        choices = {
            "source_table": [
                "Store_Delta",
                "store_snapshot",
                "store_feed",
                " store_delta",
                "`store_delta`",
                "",
                None,
            ],
            "target_table": [
                "STORE_HISTORY",
                "legacy_history",
                "store_delta",
                "load_requests",
                "a.b.c",
                None,
            ],
            "key_columns": [
                ["store_id"],
                ["STORE_ID", "store_id"],
                ["location"],
                [None],
                [],
                list("abcdef"),
                None,
            ],
            "start_column": ["Start_Date", "end_date", "start_date ", None],
            "end_column": ["end_date", "valid_to", "", None],
            "flag_column": ["ACTIVE_FLAG", "is_current", "", None],
            "refresh_type": ["delta", " FULL", "full", "", None],
            "run_date": [
                "2022-10-26",
                "2022-10-27",
                "2022-10-25",
                "2022-02-30",
                "20221026",
                "2022-10-26 ",
                "",
                None,
            ],
            "open_end": ["9999-12-31", "2999-12-31", "never", "", None],
        }
        random_fields = self.random.sample(list(choices), self.pick([1, 1, 2]))
        request = {
            name: self.pick(values) if name in random_fields else values[0]
            for name, values in choices.items()
        }
        return request | {"request_id": request_id}

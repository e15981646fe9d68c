"""A small synthetic marketplace that covers the edge cases the schemas allow.

Keys are skewed: one order, seller, customer and prefix each account for about a third of the rows.
Timestamps are coarse-grained, so ties and exact boundaries (7, 14, 90 and 180 days, half months)
are common. IDs sort differently by code point than by UTF-16 code unit, and coordinates cover a
pole and the antimeridian.
"""

import csv
import io
import random
from datetime import datetime, timedelta

from marketspark.sources.schemas import MARKET_TABLES, ORDERS

NAN = float("nan")
# Adding 70 days gives a local time in New York's daylight saving time gap.
START_TIME = datetime(2023, 1, 1, 2, 30)
STATUSES = ["delivered"] * 12 + [
    "canceled",
    "shipped",
    "unavailable",
    "Delivered",
    "delivered ",
]
CATEGORIES = ["a", "a", "a", "b", "c", "ｚ", "𝒳", "nameless", "A", "untranslated"]
TRANSLATIONS = [
    ("a", "alpha"),
    ("b", "alpha"),
    ("c", "gamma"),
    ("ｚ", "wide"),
    ("𝒳", "script"),
]
COMMENTS = [
    "",
    "   ",
    "NA",
    "Bom bom BOM",
    "ruim, ruim!\nAtraso",
    'say "ótimo" \\o/',
    "o\u0301timo 📦",
    "line one\r\nline two",
    "bom " * 6000 + "fim",
]
COORDINATES = [
    (-23.0, -19.0),
    (-23.0, -19.0),
    (-23.1, -19.1),
    (-23.2, -19.0),
    (23.0, 161.0),
    (10.0, 179.95),
    (10.0, -179.95),
    (89.95, 0.0),
    (89.95, 180.0),
    (0.0, 0.0),
    (-60.0, 80.0),
]
MALFORMED_TIMESTAMPS = [
    "",
    "NA",
    "pending",
    "2023-02-30 00:00:00",
    "2023-1-2 03:04:05",
    "2023-01-02",
]
EDGE_CASE_NUMBERS = [
    "4.0",
    "4.5",
    "1e2",
    "007",
    "+3",
    " 5",
    "1,5",
    "inf",
    "1e999",
    "3000000000",
    "#N/A",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    return _MarketGenerator(seed).tables()


class _MarketGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[tuple]]:
        market = {
            "orders": [self.order(f"o{n}", complete=n < 3) for n in range(150)],
            "order_items": self.repeated([self.item() for _ in range(900)]),
            "order_reviews": self.repeated([self.review() for _ in range(300)]),
            "customers": [(self.name("c", n), *self.address()) for n in range(60)],
            "sellers": self.repeated([self.listing() for _ in range(90)]),
            "geolocation": self.repeated([self.point() for _ in range(150)]),
            "products": [self.product(n) for n in range(90)],
            "product_category_name_translation": [*TRANSLATIONS, ("nameless", None)],
        }
        change_feed = self.repeated([self.change(n) for n in range(200)])
        return market | {"order_feed": change_feed, "csv_records": self.exports(market)}

    def maybe(self, value):
        return None if self.random.random() < 0.07 else value

    def repeated(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        return self.random.sample(rows, len(rows))

    def name(self, prefix: str, number: int) -> str:
        return f"{prefix}{['', 'ｚ', '𝒳'][number % 3] if prefix == 'p' else ''}{number}"

    def key(self, prefix: str, count: int, hot: float = 1 / 3) -> str | None:
        """Return a nullable foreign key. ID 0 is the hot key, and the last few IDs are orphans."""
        number = 0 if self.random.random() < hot else self.random.randrange(count + 3)
        return self.maybe(self.name(prefix, number))

    def time(self, base: datetime, min_days: int, max_days: int) -> datetime:
        jitter = self.pick(
            [timedelta()] * 6 + [timedelta(microseconds=1), timedelta(hours=12)]
        )
        return base + timedelta(days=self.random.randint(min_days, max_days)) + jitter

    def amount(self) -> float | None:
        return self.maybe(
            self.pick([0.0, NAN, 10.0, 10.0, 19.9, 250.0, 1000.0, 9000.0])
        )

    def order(self, order_id: str | None, complete: bool = False) -> tuple:
        purchased_at = self.time(
            START_TIME + timedelta(days=5 * self.random.randrange(70)), 0, 0
        )
        milestones = [
            self.time(purchased_at, *span)
            for span in [(0, 0), (-1, 4), (-1, 40), (-1, 20)]
        ]
        if complete:
            return order_id, "c0", "delivered", purchased_at, *milestones
        return (
            order_id,
            self.key("c", 60),
            *map(self.maybe, [self.pick(STATUSES), purchased_at, *milestones]),
        )

    def item(self) -> tuple:
        order_id = (
            self.pick(["o1", "o2"])
            if self.random.random() < 0.2
            else self.key("o", 150)
        )
        deadline = self.maybe(self.time(START_TIME, 0, 350))
        product_id = self.key("p", 90, hot=0.1)
        seller_id = self.key("s", 25)
        return order_id, product_id, seller_id, deadline, self.amount(), self.amount()

    def review(self) -> tuple:
        score = self.pick([1, 1, 1, 2, 3, 4, 5, 5, 5, 5, 0, 10])
        details = map(
            self.maybe, [score, self.pick(COMMENTS), self.time(START_TIME, -10, 380)]
        )
        return f"r{self.random.randrange(200)}", self.key("o", 150), *details

    def listing(self) -> tuple:
        return self.key("s", 25) or "s0", *self.address()

    def address(self) -> tuple:
        prefix = self.pick([0, *range(len(COORDINATES) + 1)])
        city = self.pick(["rio", "Rio"])
        state = self.pick(["AA", "BB", "aa"])
        return tuple(map(self.maybe, [prefix, city, state]))

    def point(self) -> tuple:
        prefix = (
            2
            if self.random.random() < 1 / 3
            else self.random.randrange(len(COORDINATES))
        )
        lat, lng = COORDINATES[prefix]
        if prefix == 2:
            lat += self.pick([0.0, 0.01, -0.02, 0.03, 0.5, -0.6])
        return (
            self.maybe(prefix),
            self.maybe(lat),
            NAN if prefix == 9 else self.maybe(lng),
        )

    def product(self, number: int) -> tuple:
        counts = [self.maybe(self.random.randrange(5)) for _ in range(3)]
        measurements = [self.amount() for _ in range(4)]
        return (
            self.name("p", number),
            self.maybe(self.pick(CATEGORIES)),
            *counts,
            *measurements,
        )

    def change(self, change_id: int) -> tuple:
        changed_at = START_TIME + timedelta(
            days=self.pick([70, 200]), hours=self.random.randrange(6) / 2
        )
        received_at = changed_at + self.pick(
            [timedelta(), timedelta(hours=1), timedelta(days=150)]
        )
        order_id, customer_id, _, *timestamps = self.order(self.key("o", 170))
        status = self.maybe(self.pick(STATUSES[10:]))
        raw_timestamps = [
            self.text(timestamp, MALFORMED_TIMESTAMPS) for timestamp in timestamps
        ]
        return (
            change_id,
            changed_at,
            received_at,
            order_id,
            customer_id,
            status,
            *raw_timestamps,
        )

    def text(self, value, dirty_values: list[str]) -> str | None:
        if dirty_values and self.random.random() < 0.05:
            return self.pick(dirty_values)
        if isinstance(value, datetime):
            return f"{value:%Y-%m-%d %H:%M:%S}"
        return None if value is None else str(value)

    def exports(self, market: dict[str, list[tuple]]) -> list[tuple]:
        files = {
            "drop_0000/coupons.csv": ["code,a.b,uses,none", "x,1.5e3,+4,", "y,2,-1,NA"],
            "drop_0001/shop_coupons_dataset.csv": ["code,Code"],
            "drop_0001/shop_orders_dataset.CSV": [",".join(ORDERS.names), "stray"],
            "drop_0001/old/shop_orders_dataset.csv": [",".join(ORDERS.names), "stray"],
        }
        for name, schema in MARKET_TABLES.items():
            dtypes = [field.dataType.simpleString() for field in schema]
            dirty_values = [
                {"string": [], "timestamp_ntz": MALFORMED_TIMESTAMPS}.get(
                    t, EDGE_CASE_NUMBERS
                )
                for t in dtypes
            ]
            rows = [
                list(map(self.text, row, dirty_values))
                for row in self.repeated(market[name])
            ]
            header = schema.names
            layouts = [
                [header, *rows[0::4], rows[0][:-1]],
                [row[::-1] for row in [header, *rows[1::4]]],
                [row[:-1] for row in [header, *rows[2::4]] if any(row[:-1])],
                [[*header, "batch"], *[[*row, "1"] for row in rows[3::4]]],
            ]
            for drop_index, records in enumerate(layouts):
                quoting = csv.QUOTE_ALL if drop_index == 3 else csv.QUOTE_MINIMAL
                lines = [_format_csv_record(record, quoting) for record in records]
                files[f"drop_{drop_index:04d}/shop_{name}_dataset.csv"] = lines
        records = [
            (path, *line) for path, lines in files.items() for line in enumerate(lines)
        ]
        return self.random.sample(records, len(records))


def _format_csv_record(fields: list[str | None], quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")

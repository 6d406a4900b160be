"""Generate a small random dataset dense in edge cases.

All values are synthetic, including the e-mail addresses and malformed messages. Ids are drawn from small ranges
with one hot key, and timestamps fall on or one microsecond off the boundaries that the jobs depend on.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DAYS = [
    datetime(2025, month, day)
    for month, day in [(4, 2), (5, 31), (6, 1), (6, 10), (6, 17), (6, 21), (6, 24)]
]
MINUTES = [-30, -5, -1, 0, 0, 0, 1, 5, 15, 30, 60, 91]
DELAYS = [
    timedelta(minutes=minutes) for minutes in (-4320, -1, 0, 0, 1, 1, 60, 4320, 10_000)
]
AMOUNTS = [
    "0.01",
    "0.05",
    "12.34",
    "50.00",
    "99.99",
    "100.00",
    "250.00",
    "500.00",
    "0.00",
    "-5.00",
]
STATUSES = [
    "delivered",
    "delivered",
    " Shipped ",
    "confirmed",
    "cancelled",
    "returned",
    "pending",
    "shipped\t",
    "",
]
STEPS = [
    ("page_view", "product"),
    (" Page_View", "PRODUCT "),
    ("add_to_cart", "product"),
    ("add_to_cart", "checkout"),
    ("page_view", "checkout"),
    ("purchase", "confirmation"),
    ("Purchase", "checkout"),
    ("search", "search"),
    ("click", "é"),
    ("", ""),
]
EMAILS = [
    "a@x.test",
    "A@X.test",
    "b.c+d@y-z.example",
    "b@x.test",
    " b@x.test",
    "b@x.test\n",
    "É@x.test",
    "nobody",
]
REFERRERS = [
    "https://Store.Example/a",
    "http://One.test:80/",
    "x://two.test?a://b",
    "://",
    "none",
]
HOT_USER = 4_000_000_000


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.offsets = [2**32 - 70, 0]

    def pick(self, *values):
        """Return a random choice from ``values``, or occasionally None."""
        return None if self.random.random() < 0.06 else self.random.choice(values)

    def key(self, num_keys: int) -> int:
        """Return the hot key 0 a third of the time, otherwise a random key below ``num_keys``."""
        return 0 if self.random.random() < 1 / 3 else self.random.randrange(num_keys)

    def user_id(self) -> int | None:
        return self.pick(HOT_USER + self.key(40))

    def time(self) -> datetime:
        jitter = timedelta(
            minutes=self.random.choice(MINUTES),
            microseconds=self.random.choice([0, 0, 0, 1, -1]),
        )
        return self.random.choice(DAYS) + jitter

    def time_text(self, time: datetime) -> str | None:
        east = time + timedelta(hours=5, minutes=30)
        west = time - timedelta(hours=3, minutes=30)
        valid = [
            time.isoformat(),
            f" {time} ",
            f"{time.isoformat()}Z",
            f"{east}+05:30",
            f"{west}-03:30",
        ]
        invalid = [
            "2025-02-30T00:00:00",
            "2025-06-01",
            "2025-06-01T24:00:00",
            f"{time.isoformat()}\n",
            "2025",
        ]
        return self.pick(*valid * 9, *invalid)

    def amount(self, numeric_type=float):
        return self.pick(*map(numeric_type, AMOUNTS))

    def envelope(self, sent_at: datetime) -> dict:
        partition = self.random.randrange(2)
        self.offsets[partition] += self.random.choice([1] * 12 + [2, 3, 64, 65])
        arrived_at = (
            sent_at
            + self.random.choice(DELAYS)
            + timedelta(microseconds=self.random.choice([0, 0, 1, -1]))
        )
        return {
            "msg_partition": partition,
            "msg_offset": self.offsets[partition],
            "arrived_at": arrived_at,
        }

    def event(self, time: datetime) -> dict:
        event_type, page_type = self.random.choice(STEPS)
        browser_id = self.key(60)
        user_id = HOT_USER + browser_id // 2
        properties = {
            "quantity": self.pick("1", "3", "two", "12345", "2\n"),
            "price": self.pick("9.99", "10", "0.5", "1.234", "5."),
            "query": self.pick("CAFÉ  mug", "café\tmug\n", "tent", " ", ""),
            "results_count": self.pick("0", "00", "7"),
        }
        return {
            "event_id": self.pick(f"e{self.key(1500)}"),
            "session_id": self.pick(f"s{self.key(50)}"),
            "user_id": (
                self.pick(*[user_id] * 12, user_id + 1) if browser_id < 55 else None
            ),
            "anonymous_id": self.pick(f"b{browser_id}"),
            "event_type": self.pick(event_type),
            "page_type": self.pick(page_type),
            "url": self.pick("/", "/a", "/a?x=1#y", "/a#y?z", "/A", "/b", "?q", ""),
            "referrer": self.pick(*REFERRERS),
            "device": self.pick("mobile", "mobile", " Mobile ", "mobile\t"),
            "browser": self.pick("Q", "Q", " Q"),
            "os": self.pick("H", "H ", "H", "D"),
            "ip_address": self.pick("192.0.2.1"),
            "timestamp": self.time_text(time),
            "properties": self.pick(properties, properties, properties, {}),
        }

    def item(self) -> dict:
        price = self.random.choice([0.1, 12.34, 50.0])
        quantity = self.random.choice([1, 1, 3, 0, -1])
        return {
            "product_id": self.pick(self.key(70)),
            "quantity": self.pick(quantity),
            "unit_price": self.pick(price),
            "discount_amt": self.pick(0.0, 1.5),
            "line_total": self.pick(*[round(price * quantity, 2)] * 8, 7.0),
        }

    def order(self, time: datetime) -> dict:
        items = [
            self.item()
            for _ in range(self.random.choice([0, 1, 1, 1, 2, 2, 3, 4, 5, 6, 110]))
        ]
        return {
            "order_id": self.pick(f"o{self.key(260)}"),
            "user_id": self.user_id(),
            "status": self.pick(*STATUSES),
            "items": self.pick(items, items, items, [*items, None]),
            "item_count": self.pick(len(items), len(items), 100),
            **{
                name: self.amount()
                for name in ("subtotal", "shipping_cost", "tax_amt", "total_amt")
            },
            "payment_method": self.pick("card", " Wallet"),
            "created_at": self.time_text(self.time()),
            "updated_at": self.time_text(time),
            "carrier": self.pick("Swift", "swift"),
            "tracking_number": self.pick("t1"),
            "shipped_at": self.time_text(self.time()),
            "delivered_at": self.time_text(self.time()),
        }

    def stored_order(self, index: int) -> dict:
        times = {
            name: self.pick(self.time())
            for name in ("created_at", "updated_at", "shipped_at", "delivered_at")
        }
        amounts = {
            name: self.amount(Decimal)
            for name in ("subtotal", "shipping_cost", "tax_amt", "total_amt")
        }
        return {**self.order(self.time()), **times, **amounts, "order_id": f"o{index}"}

    def stored_user(self, index: int) -> dict:
        return {
            "user_id": HOT_USER + index,
            "email": self.random.choice(EMAILS),
            **{
                name: self.pick("Zoë ", "")
                for name in ("username", "first_name", "last_name", "phone")
            },
            "is_active": self.pick(True, False),
            "segment": self.pick("new", " LOYAL ", "new\t"),
            "acquisition_channel": self.pick("Émail", "direct"),
            "created_at": self.pick(self.time()),
            "updated_at": self.pick(self.time()),
        }

    def user(self, time: datetime) -> dict:
        times = {
            "created_at": self.time_text(self.time()),
            "updated_at": self.time_text(time),
        }
        overrides = {
            "user_id": self.user_id(),
            "email": self.pick(*EMAILS),
            "is_active": self.pick(True, "true", 0),
        }
        return {**self.stored_user(0), **times, **overrides}

    def product(self, product_id: int) -> dict:
        return {
            "product_id": product_id,
            **{
                name: self.pick('12" pan, "new"', "Ünï", "")
                for name in ("sku", "name", "brand")
            },
            "category": self.pick("Café", " CAFÉ ", "games"),
            "subcategory": self.pick("a", "B "),
            "price": self.amount(Decimal),
            "discount_pct": self.pick(Decimal("0.1250")),
            "final_price": self.amount(Decimal),
            "stock_qty": self.pick(-1, 0, 9, 10),
            "rating": self.pick(*map(Decimal, ["2.4", "2.5", "3.5", "4.4", "4.5"])),
            "review_count": self.pick(0, 3),
            "is_active": self.pick(True, False),
            "created_at": self.pick(self.time()),
            "updated_at": self.pick(*DAYS),
        }

    def landed(self, make_record, count: int) -> list[dict]:
        rows = [
            {**make_record(time), **self.envelope(time)}
            for time in (self.time() for _ in range(count))
        ]
        return rows + self.random.choices(rows, k=count // 10)

    def waiting(self, make_record, count: int) -> list[dict]:
        rows = []
        for time in (self.time() for _ in range(count)):
            fields = {
                name: value
                for name, value in make_record(time).items()
                if self.random.random() > 0.03
            }
            fields["shipping_address"] = self.pick(
                {"country": self.pick("XA", " xb ", "ZZ", "")}, "XA"
            )
            if self.random.random() < 0.1:
                fields[self.random.choice(["user_id", "total_amt", "item_count"])] = (
                    self.random.choice(["7", "x", 1.5])
                )
            payload = json.dumps(
                fields, ensure_ascii=self.random.random() < 0.5
            ).encode()
            invalid_utf8 = payload.replace(b"a", b"\xff")
            malformed = [
                payload[:-9],
                payload + b" x",
                payload + payload,
                b"[%s]" % payload,
                invalid_utf8,
                b"",
                b"7",
            ]
            rows.append(
                {
                    "msg_key": "k",
                    "msg_value": self.pick(*[payload] * 30, *malformed),
                    **self.envelope(time),
                }
            )
        return rows


def write_edge_case_dataset(output_dir: Path, like: Path, seed: int = 7) -> None:
    """Write the edge-case tables to ``output_dir``, using the schemas of the dataset at ``like``."""
    generator = _EdgeCaseGenerator(seed)
    orders = generator.landed(generator.order, 500)
    for total in (float("nan"), float("inf"), 0.004):
        overrides = {"order_id": str(total), "user_id": 1, "total_amt": total}
        orders.append({**orders[0], **generator.envelope(DAYS[0]), **overrides})
    tables = {
        "bronze_clickstream": generator.landed(generator.event, 1500),
        "bronze_orders": orders,
        "clickstream_topic": generator.waiting(generator.event, 200),
        "orders_topic": generator.waiting(generator.order, 150),
        "users_topic": generator.waiting(generator.user, 120),
        "db_users": [generator.stored_user(index) for index in [*range(34), 50, 51]],
        "db_orders": [generator.stored_order(index) for index in range(20, 320)],
        "db_products": [generator.product(product_id) for product_id in range(60)],
        "product_extracts": [
            {**generator.product(product_id), "extracted_at": day}
            for day in DAYS[1:5]
            for product_id in range(60)
            if generator.random.random() < 0.8
        ],
        "country_codes": [
            {"country_code": code, "country_name": code, "region": "R"}
            for code in ("XA", "XB", "XC")
        ],
    }
    for name, rows in tables.items():
        generator.random.shuffle(rows)
        schema = pq.read_schema(like / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )

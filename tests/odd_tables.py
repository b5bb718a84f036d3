"""Small synthetic versions of every input table, designed to exercise edge cases.

The data includes nulls in all nullable columns, duplicate rows, ties, deliberately malformed text,
extreme numbers and dates, and cycles. Most key columns have a hot key in about a third of the rows.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from plantdesk.sources.tables import TABLE_SCHEMAS, table_path
from plantdesk.vocabulary import PRIORITIES, REQUEST_TYPES
from tests.building import add_parquet_file, utc_time, make_message, ticket_id

FILES_PER_TABLE = 3

CLIENT_IDS = [f"CLIENT_{number}" for number in range(1000, 1030)]
INVALID_CLIENT_IDS = [
    None,
    "",
    "CLIENT_1000\n",
    "client_1001",
    "CLIENT_١٢٣٤",
    "CLIENT_9999",
]
INVALID_TICKET_IDS = [
    None,
    "",
    "t-1",
    ticket_id(3).upper(),
    ticket_id(4) + "\n",
    " " + ticket_id(5),
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2025",
    "26/11/2025",
    "2025-02-30T10:00:00",
    "2025-11-09T24:00:00",
    "2025-11-09T23:59:60",
    "2025-11-09 10:00:00",
    "2025-11-09T10:00:00\n",
    "2025-11-09T10:00:00.1234567",
    "2025-11-09T10:00:00+01:00",
]
EDGE_CASE_TIMESTAMPS = [
    "1582-10-10T00:00:00",
    "1969-12-31T23:59:59.5Z",
    "2025-03-09T02:30:00",
]
TEXTS = [
    None,
    "",
    "Pump leaks",
    "pump leaks ",
    'Say "oui"\nvite 🚨',
    "🙂" * 500,
    "x" * 501,
]
NON_OBJECT_PAYLOADS = [b"null", b"42", b'[{"priority": "high"}]']
UNDECODABLE_PAYLOADS = [
    None,
    b"",
    *NON_OBJECT_PAYLOADS,
    b'{"request": "cu',
    b"\x8f\xfe",
]
MAX_READING = Decimal("9999999999999999.99")

# Generated timestamps cluster around these midnights, which are the jobs' cutoff times.
DAY_BOUNDARIES = [
    utc_time("2025-11-09T00:00"),
    utc_time("2025-11-10T00:00"),
    utc_time("2025-11-24T00:00"),
]


def build_tables(seed: int = 7) -> dict[str, list]:
    generator = _RandomDataGenerator(seed)
    records = generator.with_repeats([generator.ticket() for _ in range(400)])
    return {
        "ticket_records": records,
        "ticket_messages": generator.topic(
            [generator.ticket_payload(records) for _ in range(600)]
        ),
        "offset_commits": generator.with_repeats(
            [generator.commit() for _ in range(30)]
        ),
        "sensor_readings": generator.with_repeats(
            [generator.reading() for _ in range(900)] + _make_faulty_sensor_readings()
        ),
        "sensor_messages": generator.topic(
            [generator.sensor_payload() for _ in range(300)]
        ),
        "sensor_registry": [generator.sensor(number) for number in range(1, 9)],
        "erp_orders": [
            generator.order(number, generator.randrange(120)) for number in range(60)
        ],
        "erp_order_deltas": generator.with_repeats(
            [generator.delta(version) for version in range(160)]
        ),
        "erp_order_lines": [generator.line(number) for number in range(300)],
        "crm_accounts": [generator.account(client_id) for client_id in CLIENT_IDS],
        "erp_products": [generator.product(number) for number in range(6)],
    }


def write(data_dir: Path, tables: dict[str, list]) -> str:
    """Write each table as a directory of Parquet files. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = tables.get(name, [])
        for file_index in range(FILES_PER_TABLE if rows else 1):
            add_parquet_file(
                table_path(str(data_dir), name),
                schema,
                rows[file_index::FILES_PER_TABLE],
            )
    return str(data_dir)


def _make_faulty_sensor_readings() -> list[tuple]:
    """Build readings for a stuck sensor and a drifting sensor.

    Sensor 11 is constant on all but one day. Sensor 12's drift is masked by daily fault values.
    """
    rows = []
    for step in range(45):
        timestamp = DAY_BOUNDARIES[0] + timedelta(hours=8 * step)
        rows.append(
            (11, "power", timestamp, Decimal(6 if step == 20 else 5), timestamp)
        )
        rows.append(
            (
                12,
                "power",
                timestamp,
                Decimal(step) if step % 3 else Decimal("-99.99"),
                timestamp,
            )
        )
    return rows


class _RandomDataGenerator(Random):
    def mostly(self, typical_value, edge_cases: list):
        return self.choice(edge_cases) if self.random() < 0.12 else typical_value

    def skewed(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def with_repeats(self, rows: list) -> list:
        return rows + self.sample(rows, len(rows) // 10)

    def time(self) -> datetime:
        offset = timedelta(minutes=5 * self.randrange(-18, 18))
        return (
            self.choice(DAY_BOUNDARIES)
            + offset
            + timedelta(microseconds=self.choice([0, 0, 1, -1]))
        )

    def time_text(self) -> str | None:
        valid_timestamp = self.time().replace(tzinfo=None).isoformat() + self.choice(
            ["", "Z"]
        )
        return self.mostly(valid_timestamp, INVALID_TIMESTAMPS + EDGE_CASE_TIMESTAMPS)

    def ticket(self) -> dict:
        referenced_id = ticket_id(self.skewed(range(260)))
        return {
            "ticket_id": self.mostly(
                ticket_id(self.skewed(range(250))), INVALID_TICKET_IDS
            ),
            "client_id": self.mostly(self.skewed(CLIENT_IDS), INVALID_CLIENT_IDS),
            "created_at": self.time_text(),
            "request": self.choice(
                [*TEXTS, f"See {referenced_id}.", f"0{referenced_id.upper()}f"]
            ),
            "request_type": self.mostly(
                self.skewed(REQUEST_TYPES), [None, "", "Billing", "é"]
            ),
            "priority": self.mostly(
                self.choice(PRIORITIES), [None, "", "HIGH", " high"]
            ),
        }

    def ticket_payload(self, records: list[dict]) -> dict:
        payload = dict(self.choice(records) if self.random() < 0.4 else self.ticket())
        payload.pop(self.mostly(None, list(payload)), None)
        overrides = [
            {"client_id": 42},
            {"Priority": "high"},
            {"meta": {"request": "x"}},
            {"": None},
        ]
        return payload | self.mostly({}, overrides)

    def sensor_payload(self) -> dict:
        return {
            "sensor_id": self.mostly(
                self.skewed(range(9)), [None, "3", 1.5, 2**63 - 1, 2**63]
            ),
            "metric": self.mostly("power", [None, "", "POWER", 7, True]),
            "ts": self.time_text(),
            "value": self.mostly(
                self.randrange(-999, 999) / 8, [None, "7", "FAULT", 3, 1e30, [1]]
            ),
        }

    def topic(self, payloads: list[dict]) -> list[dict]:
        next_offset = {0: 0, 1: 16_380, 7: 2**31}
        messages = []
        for payload in payloads:
            partition = self.skewed(list(next_offset))
            body = json.dumps(payload, ensure_ascii=self.random() < 0.5).encode()
            offset = next_offset[partition]
            messages.append(
                make_message(
                    offset,
                    self.mostly(body, UNDECODABLE_PAYLOADS),
                    partition,
                    self.time(),
                )
            )
            next_offset[partition] += self.mostly(1, [2, 5, 40_000])
        return [*messages, make_message(5, {}, partition=9)]

    def commit(self) -> tuple:
        consumer_group = self.choice(
            ["ticket_reports", "ticket_audit", "Ticket_Reports"]
        )
        offset = self.choice([0, 17, 16_400, 200_000, 2**31 + 20, 2**40])
        return (
            consumer_group,
            self.choice([0, 1, 7, 8]),
            offset,
            self.choice(DAY_BOUNDARIES),
        )

    def reading(self) -> tuple:
        measured_at = self.time()
        delay_seconds = self.mostly(
            self.choice([0, 1, 59.999999]), [-0.5, 60, 599.999999, 600, 86_400]
        )
        value = Decimal(self.randrange(950, 1050)) / 100
        return (
            self.mostly(self.skewed(range(1, 11)), [None]),
            self.mostly(self.choice(["power", "pressure"]), [None, "", "POWER"]),
            self.mostly(
                measured_at, [None, measured_at, utc_time("1969-12-31T23:59:59.5")]
            ),
            self.mostly(
                value, [None, Decimal("-99.99"), Decimal("500.00"), MAX_READING]
            ),
            measured_at + timedelta(seconds=delay_seconds),
        )

    def sensor(self, number: int) -> tuple:
        return (
            number,
            self.choice([None, "North", "Süd"]),
            self.choice([None, "line-1"]),
            self.choice([None, "can"]),
            [100, 100, 1, 200, 0, -5, None, 2**31 - 1][number - 1],
            self.choice([None, Decimal("9.70")]),
            self.choice([None, Decimal("10.30")]),
        )

    def order(self, number: int, version: int) -> dict:
        return {
            "order_id": 2**40 + number,
            "client_id": self.mostly(self.skewed(CLIENT_IDS), INVALID_CLIENT_IDS),
            "order_date": self.mostly(
                self.time().date(), [None, date(1999, 1, 1 + number % 28)]
            ),
            "order_status": self.choice([None, "open", "annulée"]),
            "modified_at": self.mostly(self.time(), [None]),
            "row_version": version << 16,
        }

    def delta(self, version: int) -> dict:
        return self.order(self.skewed(range(70)), version) | {
            "change_type": self.choice(["I", "U", "U", "D", "d"]),
            "modified_at": self.time(),
            "delivered_at": self.time() + timedelta(minutes=150),
        }

    def line(self, number: int) -> tuple:
        return (
            self.mostly(number, [-number, 2**62 + number]),
            2**40 + self.skewed(range(2, 75)),
            self.mostly(self.skewed(range(8)), [None]),
            self.mostly(self.randrange(1, 9), [None, -3, 2**31 - 1]),
            self.mostly(Decimal("19.99"), [None, Decimal("9999999999.99")]),
            self.choice([None, Decimal("0.07"), Decimal("-99.99")]),
        )

    def account(self, client_id: str) -> tuple:
        parent_id = self.mostly(
            self.choice([None, *CLIENT_IDS]), [client_id, "CLIENT_9999", None]
        )
        segment, nation, region = (
            self.choice([None, "", "Ünïon 🏭"]) for _ in range(3)
        )
        return (
            client_id,
            self.choice([None, "Acme"]),
            segment,
            nation,
            region,
            parent_id,
        )

    def product(self, number: int) -> tuple:
        return number, f"Part {number}", self.choice([None, "", "pumps"]), None

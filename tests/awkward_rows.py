"""Generate raw tables from edge-case values, with low-cardinality keys and sync times to force ties.

All data here, including the contacts and the deliberately malformed text, is synthetic.
"""

import json
import random
from datetime import timedelta
from decimal import Decimal

from tests.support import day

SYNC_TIMES = [
    day(-130),
    day(-40, 23),
    day(1),
    day(1, 5),
    day(25),
    day(26, 23),
    day(27),
    day(29),
    day(30, 23),
]
LONG_NOTE = "call first " * 300

RAW_NAMES = [
    *(
        f"{given} {family}"
        for given in ("Ann", "bo", "Éva", "C.")
        for family in ("Lee", "STRÖM", "Ruiz")
    ),
    *(
        "\u3000Ann Lee\r\n",
        "Lee, Ann",
        "Ann\tLee",
        "Ann\xa0Lee",
        "🐚 Lee",
        "Cher",
        "",
        " \t",
        None,
        LONG_NOTE,
    ),
]
EMAILS = [
    *(
        "ann.lee.1984@harbour.example",
        " ANN.lee.1984@Harbour.Example\xa0",
        "ann.lee.1985@harbour.example",
    ),
    *(
        "desk@front.example",
        "DESK@front.example",
        "éva@mail.example",
        "a@b.c",
        "ab",
        "",
        " ",
        None,
    ),
]
CONTACTS = [
    *EMAILS,
    "a@@b.c",
    "a b@c.d",
    "bob2@x",
    "a@.b",
    "(555) 010-0",
    "555.0100",
    "+1 5550100",
    "５５５",
    "n/a",
]
HULLS = [
    *(
        "abc-12345-d678",
        "ABC12345D678",
        "ABC12345D679",
        "ABC12345D67",
        "ABC112345D678",
        "BAC12345D678",
    ),
    *("XYZ–99999–é000", "N/A", "--", "", None),
]
FEES = [
    "$1,234.505",
    "-2.345",
    "-$0.001",
    " $ 80\u3000",
    ".5",
    "3.",
    "1e2",
    "1e40",
    "(1)",
    "€7",
    "1.2.3",
    "",
    None,
]
VENDORS = [
    "Yard",
    "Yard",
    "yard ",
    "Yarn",
    "Yarns",
    "Élec",
    "Elec",
    "🐚",
    "ALL",
    "Skippers",
    "",
    " ",
    None,
]
SERVICES = [
    "wash",
    " WASH\n",
    "Bilge",
    'say "hi", twice',
    "Révision",
    "odd job",
    "",
    " ",
    None,
    LONG_NOTE,
]
HOURS = [
    "2.5",
    "20.1",
    "0.005",
    "1.005",
    "-1",
    " .5\xa0",
    "1e1",
    "+3.",
    "4d",
    "NaN",
    "1e999",
    "2,5",
    "",
    None,
]
STATUSES = [
    "completed",
    "Completed",
    "COMPLETED",
    "in progress",
    "In Progress",
    "completed ",
    "void",
    "",
    None,
]
TIMES = [
    *(
        "2025-07-26 00:00:00",
        "2025-07-25T23:59:59.999999Z",
        "2025-07-27 22:00:59-05:00",
        "2025-07-28",
    ),
    *(
        "\t2025-07-28 00:01:01 UTC\n",
        "2025-07-29T01:00:00.5+05:30",
        "2025-07-24 00:00:00",
        "2025-06-30 23:59:59",
    ),
    *(
        "2025-03-09 02:30:00",
        "1970-01-01",
        "1969-12-31 23:59:59",
        "2026-01-01 00:00:00",
    ),
    *(
        "2025-02-30",
        "2025-07-01 24:00:00",
        "0000-00-00 00:00:00",
        "2025-07-01Z",
        "2025-7-1",
        "12:30",
        " ",
        None,
    ),
]
EVENT_TYPES = [
    "created",
    "renewed",
    "Upgraded",
    "payment_failed",
    "CHURNED",
    "cancelled",
    "canceled ",
    "",
    None,
]
EVENT_TIMES = [
    day(-150),
    day(-61),
    day(1),
    day(1) - timedelta(microseconds=1),
    day(20),
    day(28),
    day(70),
    None,
]
AMOUNTS = [
    Decimal("29.00"),
    Decimal("29.00"),
    Decimal("161.07"),
    Decimal("0.00"),
    Decimal("-25.00"),
    None,
]
MALFORMED_PAYLOADS = [
    *('{"sub_id":"s', '{"a":{"b":1}', "[]", '[{"a":1}]', "null", "7", "", None, "{}"),
    *('{"a":1} x', "{'a':1}", "{}{}", "{},{}", "{}] [{}"),
]
CATEGORY_MAP = [
    ("wash", "Detailing"),
    ("wash", "Detailing"),
    ("Bilge", "Plumbing"),
    ("\xa0bilge ", "Electric"),
    ('say "hi", twice', 'Odd, \\ and "quoted"'),
    ("two\nlines\r\nand\rmore", " padded "),
    ("raw_service_type", "standard_category"),
    ("#hash\\", "\n"),
    ("RÉVISION", ""),
    ("odd job", None),
    ("", "Empty"),
    (None, "Nothing"),
    (None, None),
]


def generate_tables(seed=7):
    choice = random.Random(seed).choice

    def make_sync_log(count, make_row):
        rows = [
            {"record_id": (n * 37) % count, "synced_at": choice(SYNC_TIMES)}
            | make_row(n)
            for n in range(count)
        ]
        return rows + rows[::9]

    def make_booking(n):
        return {
            "booking_id": choice([n, n, n, choice(range(-1, 12)), None]),
            "customer_full_name": choice(RAW_NAMES),
            "raw_contact": choice(
                [
                    choice(CONTACTS),
                    choice(CONTACTS),
                    "desk@front.example",
                    f"once{n % 200}@mail.example",
                ]
            ),
            "boat_name": choice(["Tern", " TERN\n", "Sea 🐚", "Sea Hag", "", None]),
            "hull_id": choice([choice(HULLS), f"OWN{n % 90:03}00X000"]),
            "slip_fee": choice(FEES),
            "marina_code": choice(["nq-01", " NQ-01\t", "sq-02", "", None]),
        }

    def make_work_order(_n):
        return {
            "work_order_id": choice(
                [f"WO-{choice(range(250))}"] * 8 + ["", "wo-1", None]
            ),
            "vendor_name": choice(VENDORS),
            "raw_service_type": choice(SERVICES),
            "hours_spent": choice(HOURS),
            "status": choice(STATUSES),
            "created_at": choice(TIMES),
            "completed_at": choice(TIMES),
        }

    def make_subscription_event(_n):
        return {
            "sub_id": choice([f"s{choice(range(120))}"] * 8 + ["", None]),
            "customer_email": choice(
                [choice(EMAILS), f"once{choice(range(200))}@mail.example"]
            ),
            "plan_name": choice(["berth", "Berth ", "dinghy", "", None]),
            "mrr_amount": choice(AMOUNTS),
            "event_type": choice(EVENT_TYPES),
            "event_timestamp": choice(EVENT_TIMES),
        }

    def make_feed_record(n):
        stream, fields = choice(
            [
                ("bookings", make_booking(n)),
                ("work_orders", make_work_order(n)),
                ("subscriptions", make_subscription_event(n)),
            ]
        )
        if stream == "subscriptions":
            fields |= {
                "mrr_amount": choice(FEES),
                "event_timestamp": choice(TIMES),
                "discount": choice([None, {"off": 1}]),
            }
        if stream == "work_orders":
            fields["work_order_id"] = choice([f"WO-{choice(range(30))}"] * 5 + [None])
            fields |= choice(
                [
                    {},
                    {"priority": choice(["low", None])},
                    {"Priority": "x", "a.b": 1, "record_id": "own"},
                ]
            )
            fields |= choice(
                [{}, {"crew_size": choice([3, -1, 2.5, "3", "many", [1], None])}]
            )
        payload = choice([json.dumps(fields)] * 4 + [choice(MALFORMED_PAYLOADS)])
        return {
            "stream_name": choice([stream] * 9 + [stream.title()]),
            "payload": payload,
        }

    return {
        "raw_bookings": make_sync_log(300, make_booking),
        "raw_work_orders": make_sync_log(600, make_work_order),
        "raw_subscription_events": make_sync_log(400, make_subscription_event),
        "sync_feed": make_sync_log(300, make_feed_record),
        "service_category_map": [
            {"raw_service_type": service_type, "standard_category": category}
            for service_type, category in CATEGORY_MAP
        ],
        "service_type_reviews": [
            {
                "review_id": n,
                "raw_service_type": choice(SERVICES),
                "reviewed_category": choice(["A", "B", "", None]),
            }
            for n in range(60)
        ],
        "owner_pair_reviews": [
            {
                "review_id": n,
                "booking_id_a": choice(range(320)),
                "booking_id_b": choice(range(12)),
                "same_owner": choice([True, False, None]),
            }
            for n in range(150)
        ],
        "revised_category_map": [
            {"raw_service_type": service_type, "standard_category": category}
            for service_type, category in [*CATEGORY_MAP[2:], ("odd job", "")]
        ],
        "erasure_requests": [
            {"request_id": n, "raw_contact": contact}
            for n, contact in enumerate(
                [EMAILS[1], "555 01 00", "ONCE7@mail.example", "x@y.z", "n/a", "", None]
                * 2
            )
        ],
    }

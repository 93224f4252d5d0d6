"""Generate a small export full of edge cases that still satisfy the table constraints.

Values are drawn from small pools, so ties and boundary values are frequent. IDs repeat across
accounts, later versions change a transaction's time, and sequence order differs from timestamp order.
All data, including the chat replies and the malformed payloads, is synthetic.
"""

import json
import random
from decimal import Decimal

from tests.support import AS_OF, DAY, MONTH_START, clock, make_mcc_dictionary_body

# 2024-03-31 01:30 UTC. Adding two hours gives a wall-clock time in Kyiv's DST gap.
BASE_UNIX_TIME = 1711848600
# The last two sort differently by code point than by UTF-16 code unit.
ACCOUNTS = ["a", "a", "a", "A", "b", "ｚ", "😀"]
DESCRIPTIONS = [
    *["Corner Bakery"] * 6,
    " corner bakery",
    "CORNER BAKERY #12",
    "Corner Bakerz",
    "Cornr Bakerz",
    "Кав'ярня «Зоря»",
    "Café 😀\nline",
    "100% {off}",
    "",
    "  ",
    "42",
    None,
]
CATEGORIES = [
    "Food",
    "Food",
    "Other",
    "food",
    "Food ",
    "Здоров'я",
    "Bills: phone",
    "",
    "ｚ",
    "😀",
]
MCC_CODES = [5411, 5411, 742, 4829, 5812, 7, 9999, 10000, -1, None]
AMOUNTS = [-500, -500, -500, -500, 500, 500, -1, 0, None, -(2**40)]
DAY_OFFSETS = [0, 0, 0, 1, 26, 30, 52, 61, 87, 90, 96]
SECOND_OFFSETS = [0, 0, 0, 1, -1, 120, 121, 300, 301, 600, 16199, 16200, 73799, 73800]

MALFORMED_BODIES = [
    None,
    "",
    "[",
    '[{"id": "x", "time": 1743465700}',
    '[{"id": "x", "time": 1743465700}] <html>',
    '[{"id": "x", "time": 1743465700}, null]',
    '[{"id": "x", "time": 1743465700}, 7]',
    '[[{"id": "x", "time": 1743465700}]]',
    '{"id": "x", "time": 1743465700}',
    "[{'id': 'x', 'time': 1743465700}]",
    '["{}"]',
    "[],[]",
    "[]]",
    "null",
]
SCHEMA_DRIFT_FIELDS = {
    "points": [1, 2**40, None],
    "Points": [3],
    "rate": [1, 1.5, 2**70],
    "tap": [True, False],
    "till": [{"no": 1}, [1]],
    "ref": [7, "r7"],
    "promo.tag": [None],
    "odd `key` here": ["x"],
}
RULE_FILES = [
    "mcc;category;comment;handle_marker\n5411;Food;shop;False\n0742;Pets;NA;TRUE\n\n4829;;;\n5411;Food;shop;false",
    '\ufeffnote;handle_marker;mcc;category\r\nx;false;5411;"Food; ""fresh""\r\nand more"\r\n\r\n'
    ';yes;58x2;Cafe\r\n;true;"742";"NULL"\r\n;false\r\n;true;99999999999999999999; Big \r\n',
    "mcc;category;comment;handle_marker\n5411;Food;shop;False\n5411;Home;shop;True;extra\n 7;Odd;None; true\n",
    "mcc;category;comment;handle_marker\n5411;Food;shop;False\n",
]
ASSIGNMENTS = [
    *(("category", name) for name in CATEGORIES),
    *(("handle_marker", flag) for flag in ("On", " no ", "T", "0")),
    ("comment", "NULL"),
    ("comment", "it's; --"),
    ("comment", "Other"),
    ("bank_description", " padded "),
    ("mcc", "+0742"),
    ("mcc", "5411"),
    ("trn_unix", "1999999999"),
    ("amount", "-5"),
    ("amount", "-0.005"),
    ("rest_balance", "99999999999999999.994"),
    ("ts", " 2024-03-31 03:30:00"),
]
INVALID_ASSIGNMENTS = [
    *(
        ("amount", text)
        for text in ("1e2", ".5", "5.", "", "1\n", "99999999999999999.995", 5)
    ),
    *(
        ("ts", text)
        for text in ("2024-02-30 10:00:00", "2024-01-01", "2024-01-01T10:00:00")
    ),
    *(("mcc", text) for text in ("9223372036854775808", "٣", "\t7")),
    ("handle_marker", "maybe"),
    ("handle_marker", False),
    ("comment", None),
    ("comment", {"nested": "x"}),
    ("Category", "Food"),
    ("trn_id", "t1"),
    ("account_id", "a"),
]


def generate_edge_case_tables(seed):
    """Generate every table in an export as a list of dicts, keyed by table name."""
    rng = random.Random(seed)
    return {
        "account_cursors": [
            {"account_id": "a", "owner_id": 1, "last_trn_unix": MONTH_START - 30 * DAY},
            {"account_id": "A", "owner_id": 1, "last_trn_unix": 0},
            {"account_id": "b", "owner_id": 2, "last_trn_unix": AS_OF},
            {"account_id": "ｚ", "owner_id": 3, "last_trn_unix": AS_OF - 60 * DAY},
            {
                "account_id": "idle",
                "owner_id": 3,
                "last_trn_unix": AS_OF - 30 * DAY - 1,
            },
        ],
        "mcc_en": [
            {
                "mcc": code,
                "group_description": group_desc,
                "short_description": short_desc,
            }
            for code, group_desc, short_desc in [
                ("5411", "Retail", "Grocery"),
                ("5411", "Retail", "Supermarket"),
                ("0742", "Farming", "Vet"),
                ("4829", None, None),
                ("+7", "Odd", "Signed"),
                ("-1", "Odd", "Negative"),
            ]
        ],
        "mcc_handling": [
            dict(zip(("mcc", "category", "comment", "handle_marker"), rule))
            for rule in [
                (5411, "Food", "shop", False),
                (5411, "Food", "shop", False),
                (742, "Pets", None, True),
                (4829, None, None, None),
                (4829, "Other", "Other", True),
                (5812, "Cafe", "", False),
                (5812, "Cafe ", "", None),
                (None, "Lost", "lost", False),
            ]
        ],
        "dimension_files": _generate_dimension_files(),
        "raw_transactions": _generate_raw_rows(rng),
        "stg_transactions": _generate_staged_rows(rng),
        "statement_responses": _generate_responses(rng),
        "review_replies": _generate_replies(rng),
        "trn_patches": _generate_patches(rng),
        "bulk_edits": _generate_bulk_edits(rng),
        "bank_history": _generate_bank_history(rng),
        "legacy_databases": [
            dict(
                zip(
                    ("database_id", "account_id", "owner_id", "last_trn_unix"), database
                )
            )
            for database in [
                (1, "a", 9, AS_OF),
                (2, "a", 8, 5),
                (3, "new", 7, None),
                (4, "A", 6, 5),
                (6, "bare", 5, 5),
            ]
        ],
        "legacy_raw": _assign_to_databases(rng, _generate_raw_rows(rng), "id", "time"),
        "legacy_staging": _assign_to_databases(
            rng, _generate_staged_rows(rng), "trn_id", "trn_unix", "ts"
        ),
    }


def _generate_bank_history(rng):
    timestamps = [
        AS_OF - DAY * days + seconds
        for days in range(0, 130, 3)
        for seconds in (-1, 0, 1)
    ]
    return [
        {
            "account_id": rng.choice(ACCOUNTS),
            "id": f"t{n}",
            "time": rng.choice(timestamps),
        }
        for n in range(600)
    ]


def _assign_to_databases(rng, rows, *required_columns):
    """Assign rows to random databases, including an unlisted one, and null a required column in every ninth row."""
    return [
        row
        | {"database_id": rng.randint(1, 5), "row_id": n}
        | ({rng.choice(required_columns): None} if n % 9 == 0 else {})
        for n, row in enumerate(rows)
    ]


def _random_time(rng):
    return BASE_UNIX_TIME + DAY * rng.choice(DAY_OFFSETS) + rng.choice(SECOND_OFFSETS)


def _random_id(rng):
    return "t1" if rng.random() < 0.25 else f"{rng.choice('tT')}{rng.randrange(80)}"


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 5)
    return rng.sample(rows, len(rows))


def _generate_raw_rows(rng):
    rows_by_key = {}
    for _ in range(900):
        event_time = _random_time(rng)
        amount = rng.choice(AMOUNTS)
        load_delay = rng.choice([-5, 60, 60, 3 * DAY, 3 * DAY + 0.5, 20 * DAY])
        key = {
            "account_id": rng.choice(ACCOUNTS),
            "id": _random_id(rng),
            "loaded_at": clock(event_time + load_delay),
        }
        rows_by_key[tuple(key.values())] = key | {
            "time": event_time,
            "description": rng.choice(DESCRIPTIONS),
            "mcc": 1,
            "originalmcc": rng.choice(MCC_CODES),
            "amount": amount,
            "cashbackamount": rng.choice([0, 5, None]),
            "balance": rng.choice([0, 500, 1000, 2**63 - 1, -(2**63), None]),
            "operationamount": rng.choice([amount, -13, 13, None]),
            "currencycode": rng.choice([980, 978, 840, None]),
            "hold": rng.choice([True, False, None]),
            "counteraccount": rng.choice([None, "outside", *ACCOUNTS[:5], "A"]),
            "comment": "the payer's note",
        }
    recurring_charges = [
        {
            "account_id": "solo",
            "id": f"s{day}",
            "time": BASE_UNIX_TIME + day * DAY + seconds,
            "loaded_at": clock(BASE_UNIX_TIME),
        }
        | {"description": "Stream", "amount": -999}
        for day, seconds in [
            (0, 0),
            (26, 0),
            (61, 0),
            (96, 1),
            (126, 1),
            (156, 1),
            (182, 0),
        ]
    ]
    return _add_duplicates(rng, [*rows_by_key.values(), *recurring_charges])


def _generate_staged_rows(rng):
    rows = []
    for _ in range(300):
        event_time = min(_random_time(rng), BASE_UNIX_TIME + 61 * DAY)
        amount = rng.choice(AMOUNTS)
        rows.append(
            {
                "account_id": rng.choice([*ACCOUNTS[:-1], "archived"]),
                "trn_id": _random_id(rng),
                "trn_unix": event_time,
                "ts": clock(event_time + 7200),
                "bank_description": rng.choice(DESCRIPTIONS),
                "mcc": (code := rng.choice(MCC_CODES)),
                "mcc_group_description": rng.choice(["Retail", "retail", None]),
                "mcc_short_description": rng.choice(["Grocery", None]),
                "category": (
                    "Food" if code in (5411, 7, 742) else rng.choice(CATEGORIES)
                ),
                "comment": rng.choice(["", "", "Other"]),
                "handle_marker": rng.random() < 0.5,
                "amount": None if amount is None else Decimal(amount) / 100,
                "cashback_amount": rng.choice([Decimal("0.05"), None]),
            }
        )
    return _add_duplicates(rng, rows)


def _generate_transaction_payload(rng):
    full_payload = {
        "id": _random_id(rng),
        "time": MONTH_START + rng.choice([-40 * DAY, -1, 0, 1, DAY, 19 * DAY]),
        "description": rng.choice(DESCRIPTIONS),
        "originalMcc": rng.choice(MCC_CODES),
        "amount": rng.choice(AMOUNTS),
        "cashbackAmount": 5,
        "balance": 2**62,
        "hold": rng.random() < 0.5,
    }
    sampled_fields = {
        key: value for key, value in full_payload.items() if rng.random() < 0.92
    }
    return sampled_fields | {
        key: rng.choice(pool)
        for key, pool in rng.sample(list(SCHEMA_DRIFT_FIELDS.items()), 1)
    }


def _generate_responses(rng):
    rows = []
    for index in range(160):
        start = MONTH_START + rng.choice([0, 0, 100, 101, 202, 1000, 5000])
        end = start + rng.choice([-1, 0, 100, 100, 300])
        page = [
            _generate_transaction_payload(rng) for _ in range(rng.choice([0, 1, 3, 8]))
        ]
        if index % 20 == 0:
            oldest_time = rng.choice([end, end - 50, None])
            page = [
                {"id": f"p{n % 450}", "time": oldest_time}
                for n in range(rng.choice([499, 500, 500, 501]))
            ]
        body = json.dumps(page, ensure_ascii=index % 2 == 0)
        status = rng.choice([200, 200, 200, 429, 500, None])
        if index % 10 == 5:
            body = MALFORMED_BODIES[index // 10 % len(MALFORMED_BODIES)]
            status = 200
        rows.append(
            {
                "response_id": 2**53 + index,
                "request_id": rng.randrange(60),
                "run_id": rng.randrange(3),
                "account_id": rng.choice(ACCOUNTS),
                "from_unix": start,
                "to_unix": end,
                "requested_at": clock(
                    MONTH_START + rng.randrange(-3, 200) * 61 + rng.choice([0, 0, 0.5])
                ),
                "status": status,
                "body": body,
            }
        )
    return rng.sample(rows, len(rows))


def _generate_dimension_files():
    valid_body = make_mcc_dictionary_body("5411", "0742", "7x", name="Крамниця")
    incomplete_body = '[{"mcc": "5411"}]'
    english_bodies = [
        valid_body,
        make_mcc_dictionary_body("5411", "5411", "4829"),
        valid_body + "]",
        None,
    ]
    ukrainian_bodies = [
        valid_body[:-5],
        valid_body,
        incomplete_body,
        make_mcc_dictionary_body("0742", "00742"),
    ]
    files = []
    for index, bodies in enumerate(zip(english_bodies, ukrainian_bodies, RULE_FILES)):
        fetched_at = clock(BASE_UNIX_TIME + (1, 26, 52, 87)[index] * DAY + 60)
        for kind, body in zip(("mcc_en", "mcc_ua", "mcc_handling"), bodies):
            if body is not None:
                files.append(
                    {
                        "file_id": 100 - len(files),
                        "kind": kind,
                        "fetched_at": fetched_at,
                        "body": body,
                    }
                )
    return files


def _generate_replies(rng):
    callback_payloads = [f"category:{name}" for name in CATEGORIES] + [
        "more_info",
        "Category:x",
        " category:x",
        None,
    ]
    reply_delays = [-1, 0, 1800, 1800.5, 3600, 7 * DAY, 7 * DAY + 0.5]
    rows = [
        {
            "seq": seq,
            "trn_id": rng.choice([_random_id(rng), _random_id(rng), "unknown", None]),
            "owner_id": rng.choice([1, 1, 2]),
            "replied_at": clock(_random_time(rng) + rng.choice(reply_delays)),
            "data": rng.choice(callback_payloads),
        }
        for seq in range(200)
    ]
    return _add_duplicates(rng, rows)


def _generate_patches(rng):
    updates = [dict(rng.sample(ASSIGNMENTS, rng.choice([1, 2, 3]))) for _ in range(90)]
    updates += [
        {"category": "Food", column: value} for column, value in INVALID_ASSIGNMENTS
    ] + [{}, [], "{}", None]
    bodies = [
        json.dumps({"set_dict": assignments, "client": 1}) for assignments in updates
    ]
    bodies += [None, "", "{}", bodies[0] + "}", bodies[0][:-1], f"[{bodies[0]}]"]
    return [
        {
            "seq": seq,
            "trn_id": _random_id(rng),
            "received_at": clock(_random_time(rng)),
            "body": body,
        }
        for seq, body in enumerate(rng.sample(bodies, len(bodies)))
    ]


def _generate_bulk_edits(rng):
    def sample_assignments():
        pool = ASSIGNMENTS if rng.random() < 0.9 else INVALID_ASSIGNMENTS
        return json.dumps(dict(rng.sample(pool, rng.choice([0, 1, 1, 1, 1, 1, 1, 2]))))

    return [
        {
            "seq": seq,
            "account_id": rng.choice(ACCOUNTS),
            "set_dict": sample_assignments(),
            "condition_dict": sample_assignments(),
        }
        for seq in rng.sample(range(60), 60)
    ]

"""Generator for a small export with a high proportion of edge-case rows.

All data, including credentials and corrupted text, is synthetic. Values are sampled from short
lists with a fixed seed, so ties, conflicts and duplicates are common, and one hot key accounts for
about a third of each table.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

SKEWED_USER_ID = 1001

TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(1970, 1, 1),
    datetime(2023, 11, 5, 1, 30),  # Ambiguous in New York (DST overlap).
    datetime(2024, 3, 10, 2, 30),  # Nonexistent in New York (DST gap).
    datetime(2024, 6, 30, 23, 59, 59, 999999),
    datetime(2024, 10, 3),
    datetime(2024, 12, 1),
    datetime(2025, 1, 1),
]
OFFSETS = [
    timedelta(minutes=minutes, microseconds=micros)
    for minutes, micros in [
        (0, 0),
        (0, 0),
        (0, 1),
        (0, -1),
        (5, 0),
        (-5, -1),
        (30, 0),
        (60, 1),
    ]
]
BLANKS = [None, "", "  ", "\t", "\N{NO-BREAK SPACE}"]
BAD_EMAILS = [
    "nope",
    "a@b",
    "a@b.example\n",
    "é@b.example",
    "\N{KELVIN SIGN}@b.example",
]
NAMES = [
    "Ann Lee",
    " Ann \t Lee ",
    "ann\vlee",
    "Anne Lee",
    "Ann Leé",
    "Nan Lee",
    "Bo",
    "B",
    "😀 Bo",
]
USERNAMES = [
    "guest",
    "Guest ",
    "ÉQUIPE",
    "équipe",
    "Жук",
    "two words",
    "\U0001f600",
    "～",
]
BIRTH_DATES = [
    None,
    *(
        date(1753, 1, 1),
        date(1899, 12, 31),
        date(1900, 1, 1),
        date(2025, 1, 1),
        date(2025, 1, 2),
    ),
    *[date(1970, 1, 1)] * 3,
]
PHONES = [
    *(
        "+9991234567890",
        "+999 123-456-7890",
        "123456789",
        "1234567890",
        "123456789012345",
    ),
    *(
        "1234567890123456",
        "12345+67890",
        "0000000000",
        "1234567890\n",
        "١٢٣٤٥٦٧٨٩٠١",
        "call me",
    ),
]
TEXTS = [
    " hi ",
    "NULL",
    "\\N",
    "\\n\\",
    'say "so", twice',
    "a\r\nb\rc\n",
    "#",
    "😀",
    "x" * 3000,
]
JSON_DOCUMENTS = [
    '{"social_media": {"instagram": "a\\u00e9\\"\\n"}, "preferences": {"theme": "dark"}}',
    '{"preferences": {"theme": "dark", "theme": "light"}, "social_media": {"instagram": 7}}',
    '{"preferences": {"theme": "dark"}, "preferences": {"Theme": "", "deep": {"er": [{"no": 1}]}}}',
    '{"social_media": "{\\"instagram\\": \\"text\\"}", "preferences": {"theme": ""}}',
    ' {"a.b": true, "a": {"b": false, "": null}, "": {"n": -1.5e999}} ',
    *(
        "{}",
        "[]",
        "null",
        '"text"',
        "12",
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1,}',
        '{"a": NaN}',
    ),
    *("{'a': 1}", '{"a": "cut', "1, 2"),
]
LABELS = {
    "user_roles": (
        "role",
        ["admin", " Admin ", "ADMIN\t", "user", "Rédacteur", "ALL", "r" * 51],
    ),
    "user_divisions": (
        "division_name",
        ["Tech", " Tech ", "tech", "HR", "Field \t Ops", "ALL"],
    ),
    "user_logs": (
        "action",
        ["login", " LOGIN ", "profile_updated", " Profile_Updated", "É"],
    ),
}
CSV_IDS = [
    "1",
    "2",
    "9001",
    "9002",
    '"9003"',
    "-009004",
    "9" * 19,
    "+5",
    " 6",
    "7.0",
    "",
    '""',
]
CSV_USER_IDS = [
    "1001",
    "1001",
    '"7"',
    "-9223372036854775808",
    "",
    "",
    '""',
    "undefined",
]
CSV_ACTIONS = [
    "login",
    " x ",
    "",
    '""',
    '"a ""b"", c"',
    '"open',
    'a"b',
    '"a"b',
    "a\nb",
    "a,b",
]
CSV_TIMESTAMPS = [
    "2024-03-10 02:30:00",
    "2024-12-01 10:00:00.5",
    '"2024-02-29 00:00:00.123456"',
    "",
    "",
    "2023-02-29 00:00:00",
    "2024-12-01 24:00:00",
    "2024-12-01 10:00:00.1234567",
    "2024-12-01",
]
CSV_FIELDS = [CSV_IDS, CSV_USER_IDS, CSV_ACTIONS, CSV_TIMESTAMPS]


class _RandomDataGenerator(random.Random):
    def some(self, values: list, blank_rate: float = 0.15):
        return self.choice(BLANKS if self.random() < blank_rate else values)

    def time(self) -> datetime | None:
        timestamp = self.choice(TIMESTAMPS)
        return timestamp and timestamp + self.choice(OFFSETS)

    def key(self, ids: list[int], hot_key: int) -> int | None:
        return self.choices([hot_key, None, -5, self.choice(ids)], [33, 4, 4, 59])[0]

    def email(self) -> str | None:
        valid = (
            self.choice(["shared", *(f"p{self.randrange(60)}",) * 2]) + "@mail.example"
        )
        return self.choices(
            [valid, f" {valid.upper()} ", self.some(BAD_EMAILS, 0.5)], [6, 2, 2]
        )[0]

    def username(self) -> str | None:
        candidates = ["guest", f"u{self.randrange(90)}", self.some(USERNAMES, 0.4)]
        return self.choices(candidates, [3, 5, 2])[0]

    def profile(self, auth_ids: list[int]) -> dict:
        return {
            "auth_id": self.key(auth_ids, auth_ids[0]),
            "full_name": self.some([*NAMES, "n" * 101]),
            "username": self.username(),
            "birth_date": self.choice(BIRTH_DATES),
            "bio": self.some(TEXTS),
            "long_bio": self.some(TEXTS),
            "profile_json": self.some(JSON_DOCUMENTS),
            "address": self.some(TEXTS, 0.6),
            "phone_number": self.some(PHONES, 0.5),
            "created_at": self.time(),
            "updated_at": self.time(),
        }

    def payload(self) -> str | None:
        fields = {
            "email": self.choice(
                [self.email(), *(f"new{self.randrange(40)}@mail.example",) * 4]
            ),
            "password": self.choices(["made-up", "", "p" * 256], [20, 1, 1])[0],
            "full_name": self.choices(["Ann", "😀" * 100, "n" * 101], [20, 1, 1])[0],
            "username": self.choice(
                [self.username(), *(f"new{self.randrange(40)}",) * 4]
            ),
            "client": {"email": 1},
        }
        optional_fields = {
            "birth_date": [
                "1990-02-28",
                "1753-01-01",
                "1990-02-30",
                "1990-2-3",
                "",
                None,
                5,
            ],
            "phone_number": ["+9991234567890", "1" * 21, None, 12345],
            "created_at": [
                "2024-03-10 02:30:00",
                "2024-03-10 02:30:00.5",
                "2024-03-10",
                None,
            ],
            "updated_at": ["2024-12-31 23:59:59", "2024-12-31 23:59:60", None],
        }
        for key, values in optional_fields.items():
            if self.random() < 0.2:
                fields[key] = self.choice(values)
        text = json.dumps(fields)
        invalid = [
            None,
            "",
            text[:-1],
            text + "x",
            f"[{text}]",
            text[:-1] + ', "email": null}',
        ]
        return self.choices(
            [text, '{"email": 1, ' + text[1:], self.choice(invalid)], [8, 1, 1]
        )[0]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    auth_ids = [*range(1, 118), 2**40]
    user_ids = [*range(SKEWED_USER_ID, 1130), 2**41, -1]

    auth = [
        {
            "id": auth_id,
            "email": rng.email(),
            "password": rng.some(["made-up", "p" * 256]),
            "created_at": rng.time(),
            "updated_at": rng.time(),
        }
        for auth_id in auth_ids
    ]
    auth[0]["email"] = "service@mail.example"
    users = [{"id": user_id, **rng.profile(auth_ids)} for user_id in user_ids]
    users[0] |= {"auth_id": auth_ids[0], "full_name": "Service", "username": "Service"}
    tables = {"auth": auth, "users": users}

    for (table, (column, values)), row_count in zip(LABELS.items(), (150, 150, 900)):
        tables[table] = [
            {
                "id": row_id,
                "user_id": rng.key(user_ids, SKEWED_USER_ID),
                column: rng.some(values),
                "created_at": rng.time(),
            }
            for row_id in rng.sample(range(1, 2 * row_count), row_count)
        ]

    change_types = [
        "insert",
        "update",
        "update",
        "update",
        "delete",
        "delete",
        "UPDATE",
        None,
    ]
    changes = [
        {
            "change_id": change_id,
            "change_type": rng.choice(change_types),
            "user_id": rng.key([*user_ids, 7001, 7002], SKEWED_USER_ID),
            **rng.profile(auth_ids),
        }
        for change_id in range(200)
    ]
    tables["profile_updates"] = rng.sample(
        changes + changes[:40] + changes[:1] * 30, 270
    )

    requests = [
        {"request_id": 3 * i, "received_at": TIMESTAMPS[-2], "payload": rng.payload()}
        for i in range(140)
    ]
    tables["signups"] = rng.sample(requests + requests[:20], 160)

    lines = [",".join(map(rng.choice, CSV_FIELDS)) for _ in range(400)]
    lines += [
        None,
        "",
        "id,user_id,action,created_at",
        "9100,1,login",
        "9101,1,login,\n",
    ]
    tables["log_lines"] = [
        {"line_id": line_id, "file_name": f"logs_{line_id % 3}.csv", "line_text": line}
        for line_id, line in enumerate(lines)
    ]

    tables["match_reviews"] = [
        {
            "review_id": review_id,
            "user_id_a": rng.choice([SKEWED_USER_ID, -5, *rng.sample(user_ids, 3)]),
            "user_id_b": rng.choice(user_ids),
            "same_person": rng.choice([True, False, None]),
        }
        for review_id in range(80)
    ]
    return tables

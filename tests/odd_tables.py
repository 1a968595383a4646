"""Small source tables filled with the edge cases that the schemas allow.

All names, ids and malformed lines are synthetic. One owner, plan, transaction id and change
each account for about a third of their table, to exercise hot-key splitting and salting.
"""

import random
from datetime import datetime, timedelta

from stashlens.sources.tables import (
    CUSTOMERS,
    IMPORT_LINES,
    LEDGER,
    PLAN_CHANGES,
    PLANS,
    TXN_CHANGES,
)
from tests.support import at

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
HOT_OWNER, HOT_PLAN = 7, 107

OWNERS = [SMALLEST, -1, 0, LARGEST, *range(1, 70)]
PLAN_IDS = [SMALLEST, -1, 0, LARGEST, *range(100, 240)]
NAMES = [None, "", " ", "Ada", " Bola ", 'O"Neil, Jr', "Zoë", "😀", "#"]
NAMES += ["two\nlines", "c\r\nd", "\\"]
AMOUNTS = [
    None,
    0,
    1,
    -1,
    125,
    5000,
    5000,
    5000,
    10**6,
    -(10**6),
    2**40,
    LARGEST,
    SMALLEST,
]
FLAGS_MOSTLY_ON = [1, 1, 1, 0, 0, None, 2, -1]
FLAGS_MOSTLY_OFF = [0] * 12 + [1, None, 2]
BOUNDARY_TIMESTAMPS = [
    None,
    *map(
        at,
        [
            "2016-02-29 12:00:00",
            "2023-01-31 10:00:00",
            "2023-04-01 00:00:00",
            "2024-02-29 23:59:59.999999",
            "2024-03-01 00:00:00",
            "2024-03-01 00:00:00.000001",
            "2024-03-10 02:30:00",
            "2024-03-31 00:00:00",
            "2024-04-09 02:30:00",
            "2024-11-03 01:59:00",
            "2024-11-03 02:01:00",
            "2024-12-31 23:59:59.999999",
            "2025-01-28 00:00:00",
            "2025-02-28 23:59:59.999999",
            "2025-03-01 00:00:00",
            "2025-05-20 00:00:00",
            "9999-12-31 23:59:59",
        ],
    ),
]
ID_PREFIXES = ["t", "T", " t", "é", "～", "😀"]
MALFORMED_LINES = [
    None,
    "",
    " \r",
    "\t",
    ",",
    ",,,,",
    "txn_id,plan_id,owner_id,amount_minor,txn_at",
    " txn_id\r",
    "txn_id,1,2,3,2024-01-01",
    "TXN_ID,1,2,3,2024-01-01",
    "a,1,2,3",
    "a,1,2,3,2024-01-01,",
    "only-id,,,,",
    " padded , 007 , -0 , -00012 , 2024-03-10 02:30:00 \r",
    "long," + "0" * 5000 + "1,2,3,",
    "x" * 5000,
]
EDGE_CASE_NUMBERS = [
    LARGEST,
    LARGEST + 1,
    SMALLEST,
    SMALLEST - 1,
    "+1",
    "1.0",
    "1e3",
    "-",
    "1 2",
    "\t1",
]
EDGE_CASE_NUMBERS += ["1\n", "١", "NULL", "0x1", "1L", "1_000"]
EDGE_CASE_TIMESTAMP_STRINGS = [
    "0001-01-01",
    "0000-01-01",
    "9999-12-31 23:59:59",
    "10000-01-01",
    "1582-10-10",
]
EDGE_CASE_TIMESTAMP_STRINGS += [
    "2023-02-29",
    "2024-02-29",
    "2024-04-31",
    "2024-13-01",
    "0000-00-00",
    "2024-1-1",
]
EDGE_CASE_TIMESTAMP_STRINGS += [
    "2024-01-01 24:00:00",
    "2024-01-01 23:59:60",
    "2024-01-01T00:00:00",
    "2024-01-01\n",
]
EDGE_CASE_TIMESTAMP_STRINGS += [
    "2024-01-01 00:00",
    "2024-01-01 00:00:00.5",
    "2024-01-01  00:00:00",
]
EDGE_CASE_TIMESTAMP_STRINGS += ["01/02/2024", "now"]
PASS_THROUGH_TXNS = [
    ("paid in", 300, 1, LARGEST, at("2024-03-03 02:30:00")),
    ("taken out a week later", 300, 1, SMALLEST, at("2024-03-10 02:30:00")),
]


def build(seed: int = 0) -> dict:
    """Generate rows for all six source tables."""
    generator = _TestDataGenerator(seed)
    ledger = [
        (f"{generator.choice(ID_PREFIXES)}{i}", *generator.txn()) for i in range(900)
    ]
    txn_ids = [row[0] for row in ledger[:80]] + [f"new{i}" for i in range(80)]
    return {
        CUSTOMERS: [
            (owner, *generator.choices(NAMES, k=2), generator.time())
            for owner in OWNERS[:-4]
        ],
        PLANS: [(plan_id, *generator.plan()) for plan_id in PLAN_IDS[:-15]],
        LEDGER: ledger + PASS_THROUGH_TXNS,
        TXN_CHANGES: generator.change_log(txn_ids, txn_ids[0], generator.txn, 450),
        PLAN_CHANGES: generator.change_log(PLAN_IDS, HOT_PLAN, generator.plan, 180),
        IMPORT_LINES: generator.import_lines(ledger),
    }


class _TestDataGenerator(random.Random):
    def key(self, keys: list, hot_key: object) -> object:
        return hot_key if self.random() < 1 / 3 else self.choice(keys)

    def time(self) -> datetime | None:
        if self.random() < 0.3:
            return self.choice(BOUNDARY_TIMESTAMPS)
        return at("2021-06-01") + timedelta(
            days=30 * self.randrange(47), minutes=self.randrange(6)
        )

    def plan(self) -> tuple:
        if self.random() < 0.2:
            return HOT_OWNER, 1, 0, 0, 0, self.time(), 1
        flags = (
            *self.choices(FLAGS_MOSTLY_ON, k=2),
            *self.choices(FLAGS_MOSTLY_OFF, k=2),
        )
        return (
            self.choice([*OWNERS, None, None]),
            *flags,
            self.time(),
            self.choice([1, 2, None]),
        )

    def txn(self) -> tuple:
        amount = (
            self.choice(AMOUNTS) if self.random() < 0.5 else self.randrange(1, 10**5)
        )
        draw = self.random()
        if draw < 0.15:
            return (
                HOT_PLAN,
                HOT_OWNER,
                5000,
                self.choice([at("2024-06-01"), self.time()]),
            )
        if draw < 0.35:
            return HOT_PLAN, HOT_OWNER, amount, self.time()
        if draw < 0.45:
            return (
                None,
                self.choice([None, 1, 2]),
                amount,
                self.choice(BOUNDARY_TIMESTAMPS[:4]),
            )
        return (
            self.choice(PLAN_IDS),
            self.choice([*OWNERS[:50], *OWNERS[-6:]]),
            amount,
            self.time(),
        )

    def change_log(
        self, keys: list, hot_key: object, make_row, count: int
    ) -> list[tuple]:
        """Generate shuffled CDC events with out-of-order commit times and many duplicates."""
        changes = []
        for change_id in [SMALLEST, LARGEST, *range(-5, count)]:
            operation = self.choice(
                ["insert", "insert", "update", "update", "delete", "DELETE"]
            )
            committed_at = at("2025-03-02 02:30:00") + timedelta(
                days=3.5 * self.randrange(7), microseconds=self.choice([-1, 0, 0, 1])
            )
            row = () if operation == "delete" and self.random() < 0.8 else make_row()
            changes.append(
                (change_id, operation, committed_at, self.key(keys, hot_key), *row)
            )
        duplicated_insert = next(change for change in changes if change[1] == "insert")
        changes += self.sample(changes, count // 10) + [duplicated_insert] * (
            count // 2
        )
        self.shuffle(changes)
        return changes

    def import_lines(self, ledger: list[tuple]) -> list[tuple]:
        rows = self.sample(ledger, 40)
        rows += [(self.choice(ledger)[0], *self.txn()) for _ in range(20)]
        rows += [(f"new{self.key(range(30), 0)}", *self.txn()) for _ in range(60)]
        lines = [
            ",".join("" if value is None else str(value) for value in row)
            for row in rows
        ]
        lines += MALFORMED_LINES
        lines += [f"n{i},1,2,{number}," for i, number in enumerate(EDGE_CASE_NUMBERS)]
        lines += [
            f"d{i},1,2,3,{timestamp}"
            for i, timestamp in enumerate(EDGE_CASE_TIMESTAMP_STRINGS)
        ]
        self.shuffle(lines)
        return [
            (line_no, f"batch{line_no // 50}.csv", line)
            for line_no, line in enumerate(lines)
        ]

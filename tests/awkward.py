"""Generate small synthetic test tables made up mostly of edge cases.

Values are sampled from short lists, so ties, duplicates and boundary values are common. One hot key
accounts for a third of each table, ids span the 64-bit range, and references include orphans and
cycles.
"""

import random
from datetime import date, datetime, timedelta

HOT_CASE_ID = 7

CASE_IDS = [*range(1, 70), -5, 3_000_000, 2**40, 2**63 - 1]
STATUSES = ["approved"] * 4 + [
    "declined",
    "withdrawn",
    "open",
    "pending",
    "Approved",
    "",
    None,
]
STAGES = [
    "intake",
    "check",
    "waiting",
    "review",
    "referral",
    "decision",
    "approved",
    "declined",
]
UNUSUAL_STAGES = ["withdrawn", "CHECK", "review ", "archív", ""]
AMOUNTS = [
    "0.00",
    "0.10",
    "-25.50",
    "100.00",
    "100.00",
    "4321.09",
    "999999999.99",
    None,
]
REGIONS = ["Łódź", "Plzeň", 'North; "far"', "", None]
SUBJECTS = [
    "Nová  ŽÁDOST",
    " nová\tžádost\r\n",
    "nova zadost",
    "x" * 9_999,
    " \n",
    "",
    None,
]

# Gaps between steps, in seconds: ties, one microsecond, and both sides of the time limits.
STEP_GAP_SECONDS = [
    0,
    0,
    1e-6,
    1_800,
    86_400,
    86_400.000001,
    7 * 86_400,
    30 * 86_400,
    30 * 86_400 + 1e-6,
]
ARRIVAL_DELAY_SECONDS = [
    0,
    0,
    60,
    -3_600,
    86_400,
    86_401,
    168 * 3_600,
    168 * 3_600 + 1,
    50 * 86_400,
]

# Month ends, a leap day, reporting period boundaries, and a daylight saving time transition.
BOUNDARY_DATES = [
    date(2022, 12, 31),
    date(2023, 6, 30),
    date(2023, 10, 1),
    date(2024, 2, 29),
    date(2024, 5, 31),
    date(2024, 6, 30),
    date(2024, 12, 1),
    date(2024, 12, 31),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every raw table, in the column order of its declared schema."""
    gen = _EdgeCaseGenerator(seed)
    return {
        "case_headers": gen.with_copies([gen.header() for _ in range(260)]),
        "case_steps": gen.with_copies(gen.steps()),
        "case_activity": gen.with_copies(
            [gen.activity(row_id) for row_id in range(260)]
        ),
        "case_changes": gen.with_copies([gen.change(row_id) for row_id in range(90)]),
        "accounts": [(1, "Kovář", "private"), (2, None, "public"), (3, "Kovář", None)],
        "handler_postings": [gen.posting(row_id) for row_id in range(25)],
        "org_units": gen.units(),
        "holidays": gen.with_copies([gen.holiday() for _ in range(40)]),
        "stage_rules": [
            ("intake", "check", 24),
            ("check", "check", 0),
            ("check", "review", None),
        ],
    }


class _EdgeCaseGenerator(random.Random):
    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        """Duplicate some rows once and one row many times, then shuffle the result."""
        rows = (
            rows
            + self.sample(rows, len(rows) // 10)
            + [self.choice(rows)] * (len(rows) // 5)
        )
        return self.sample(rows, len(rows))

    def day(self) -> date:
        return self.choice(BOUNDARY_DATES) + timedelta(
            self.choice([0, 0, 1, -1, 5, 6, 7, 8, 30, -30])
        )

    def maybe(self, value):
        return None if self.random() < 0.1 else value

    def case_id(self) -> int:
        return HOT_CASE_ID if self.random() < 1 / 3 else self.choice(CASE_IDS)

    def case_values(self) -> tuple:
        account_id = self.maybe(self.randint(1, 4))
        unit_id = self.maybe(self.randint(1, 13))
        return (
            self.maybe(self.day()),
            self.choice(STATUSES),
            self.choice(AMOUNTS),
            account_id,
            unit_id,
        )

    def header(self) -> tuple:
        case_id = self.case_id()
        prior_id = self.choice(
            [None] * 5 + [case_id, case_id - 1, case_id - 1, self.choice(CASE_IDS)]
        )
        return (
            case_id,
            *self.case_values(),
            self.maybe("portal"),
            prior_id,
            self.choice(SUBJECTS),
        )

    def steps(self) -> list[tuple]:
        rows = []
        step_ids = iter(self.sample(range(10_000), 2_000))
        for _ in range(90):
            case_id = self.case_id()
            ts = datetime.combine(self.day(), datetime.min.time())
            for default_stage in STAGES[: self.randint(1, len(STAGES))]:
                stage = (
                    default_stage
                    if self.random() < 0.7
                    else self.choice(STAGES + UNUSUAL_STAGES)
                )
                received_at = ts + timedelta(seconds=self.choice(ARRIVAL_DELAY_SECONDS))
                handler_id = self.maybe(self.randint(1, 5))
                rows.append(
                    (case_id, next(step_ids), ts, stage, handler_id, received_at)
                )
                ts += timedelta(seconds=self.choice(STEP_GAP_SECONDS))
        return rows

    def activity(self, activity_id: int) -> tuple:
        details = (
            self.maybe(self.randint(1, 5)),
            "call",
            self.maybe(self.randint(-5, 60)),
            None,
        )
        recorded_at = datetime(2024, 1 + activity_id % 12, 2)
        return (
            activity_id,
            self.case_id(),
            self.maybe(self.day()),
            *details,
            recorded_at,
        )

    def change(self, change_id: int) -> tuple:
        op = self.choice(["upsert"] * 4 + ["delete", "delete", "UPSERT", ""])
        changed_at, received_at = (
            datetime(2025, 1, self.choice([2, 15, 16, 30])) for _ in range(2)
        )
        return (
            change_id,
            self.case_id(),
            op,
            changed_at,
            *self.case_values(),
            received_at,
        )

    def posting(self, posting_id: int) -> tuple:
        end_date = self.choice([None, self.day(), self.day(), date(9999, 12, 31)])
        return posting_id, self.randint(1, 4), self.randint(1, 5), self.day(), end_date

    def holiday(self) -> tuple:
        return self.choice(REGIONS[:2]), self.day()

    def units(self) -> list[tuple]:
        """Generate org units: a chain, a cycle with a child, a self-reference and an orphan."""
        parents = {
            1: None,
            2: 1,
            3: 2,
            4: 3,
            5: 4,
            6: 5,
            7: 8,
            8: 9,
            9: 7,
            10: 9,
            11: 11,
            12: 13,
        }
        return [
            (unit, parent, "Office", self.choice(REGIONS))
            for unit, parent in parents.items()
        ]

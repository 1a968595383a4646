"""A small, hand-verified dataset with one row for each business rule of the four reports.

All customer data is synthetic.
"""

from datetime import date

from stashlens.sources.tables import CUSTOMERS, LEDGER, PLANS

RUN_DATE = date(2025, 3, 1)

TABLES = {
    CUSTOMERS: [
        (1, "Ada", "Obi", "2023-03-01"),  # tenure of exactly 24 months
        (2, "Bola", "Eze", "2024-03-01 10:00"),  # ten hours short of 12 months
        (3, "Chi", None, "2025-01-31 10:00"),  # null last name; joined on a month end
        (4, "Dayo", "Musa", "2025-02-15"),  # tenure under one month
        (5, "Efe", "Ali", "2022-01-01"),  # no transactions
        (6, "Femi", "Ojo", "2025-05-20"),  # joins after the run date
    ],
    PLANS: [
        (10, 1, 1, 0, 0, 0, "2023-03-01"),  # idle for 366 days
        (11, 1, 0, 1, 0, 0, "2023-03-01"),  # idle for 365 days
        (12, 1, 0, 0, 0, 0, "2023-03-01"),  # neither savings nor investment
        (20, 2, 1, 1, 0, 0, "2024-03-02"),  # both savings and investment
        (21, 2, 1, 0, 0, 0, "2024-03-02"),
        (30, 3, 1, 0, 0, 0, "2025-02-01"),
        (31, 3, 0, 1, 1, 0, "2025-02-01"),  # archived but funded
        (40, 4, 1, None, 0, 0, "2025-02-15"),
        (41, 4, 0, 1, 0, 0, "2025-02-15"),  # new and unfunded
        (50, 5, 1, 1, 0, 0, "2022-01-01"),  # both savings and investment, never funded
        (51, 5, 1, 0, 1, 0, "2022-01-01"),  # archived
        (52, 5, 0, 1, 0, 1, "2022-01-01"),  # deleted
        (
            53,
            5,
            1,
            0,
            None,
            0,
            "2022-01-01",
        ),  # null is_archived, so not considered active
        (54, 5, 0, 1, 0, 0, "2024-03-01"),  # never funded, 365 days old
        (55, 5, 0, 1, 0, 0, "2024-02-29"),  # never funded, 366 days old
    ],
    LEDGER: [
        ("t01", 10, 1, 100000, "2024-02-29 23:59:59"),
        ("t02", 11, 1, 50000, "2024-03-01"),
        ("t03", 12, 1, 3000, "2023-03-10"),  # same month, different year
        ("t04", 10, 1, -500, "2025-02-01"),  # a withdrawal does not reset inactivity
        *(
            (f"t{day + 4:02}", 20, 2, 10000, f"2025-01-{day:02}")
            for day in range(1, 10)
        ),
        ("t14", 21, 2, 10000, "2025-01-10"),  # brings the monthly rate to exactly 10
        ("t15", 30, 3, 20000, "2025-02-10"),
        ("t16", 31, 3, 5000, "2025-02-11"),
        ("t17", 30, 3, None, "2025-02-12"),  # brings the monthly rate to exactly 3
        ("t18", 40, 4, 7000, "2025-02-20"),
        ("t19", 41, 4, 0, "2025-02-21"),  # a zero amount is not an inflow
        ("t20", 99, 6, 1000, None),  # unknown plan, null timestamp
        ("t21", 99, 6, 1000, None),
    ],
}

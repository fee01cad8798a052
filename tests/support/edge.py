"""A small, single-day edge case dataset in which each row exercises one reporting rule.

All names and phone numbers are made up for the tests.
"""

from datetime import date

from tests.support.tables import ms

DAY = date(2024, 1, 15)

BEFORE_DAY_START_MS = ms("2024-01-14T23:59:59.999")
DAY_START_MS = ms("2024-01-15")
NOON_MS = ms("2024-01-15T12:00")
DAY_END_MS = ms("2024-01-15T23:59:59")
WITHIN_LAST_SECOND_MS = ms("2024-01-15T23:59:59.500")
NEXT_DAY_START_MS = ms("2024-01-16")

TABLES = {
    "areas": [(1, "North"), (2, "South"), (11, "Northport"), (21, "100% City")],
    "schools": [
        (1, "Alpha School", 1, 11, 111),
        (2, "Beta School", 2, 21, 211),
        (3, "Gamma School", 1, 11, 112),
        (4, "Idle School", 2, 21, 212),
        (5, "Empty School", 2, 21, 213),
        (6, "第六中学", 2, 21, 214),
    ],
    "classes": [(10, 1, 7), (20, 2, 8), (30, 3, 9), (40, 99, 7), (50, 1, 8)],
    "class_members": [(201, 10), (201, 50), (203, 20), (203, 77)],
    "users": [
        (101, 1, 1, 1, BEFORE_DAY_START_MS, "p9", None, "b101", "Ann Li", 5),
        (102, 2, 1, 1, BEFORE_DAY_START_MS, None, None, None, "Bo Wu", 6),
        (103, 3, 1, 1, DAY_START_MS, None, None, "b103", "Cy Li", 5),
        (104, 6, 1, 1, BEFORE_DAY_START_MS, None, None, "b104", "Di Xu", 6),
        (105, 2, 1, 1, BEFORE_DAY_START_MS, None, None, "b105", "Ed Ma", 7),
        (201, 1, 0, 1, DAY_END_MS, "p1", None, None, "S One", None),
        (202, 2, 0, 1, WITHIN_LAST_SECOND_MS, "p1", None, None, "S Two", None),
        (203, 2, 0, 1, BEFORE_DAY_START_MS, "p3", None, None, "S Three", None),
        (204, 4, 0, 1, BEFORE_DAY_START_MS, "p4", None, None, "S Four", None),
        (301, 2, 3, 1, NOON_MS, None, "p1", None, "P One", None),
        (302, None, 3, 0, NOON_MS, None, "p3", None, "P Two", None),
        (303, None, 3, 1, NOON_MS, None, "p9", None, "P Three", None),
    ],
    "activations": [
        (101, NOON_MS),
        (101, DAY_END_MS),
        (201, DAY_START_MS),
        (202, NEXT_DAY_START_MS),
        (301, NOON_MS),
    ],
    "homeworks": [(1, 77), (2, 0), (3, None)],
    "assignments": [
        (1, 101, 10, 1, 30, DAY_START_MS),
        (2, 101, 20, 2, 20, DAY_END_MS),
        (3, 102, 20, 1, 25, BEFORE_DAY_START_MS),
        (4, 103, 30, 9, 40, NOON_MS),
        (5, 102, 50, 3, 10, BEFORE_DAY_START_MS),
        (6, 999, 10, 1, 5, NOON_MS),
        (7, 101, 40, 1, 1, NOON_MS),
        (8, 101, 10, 1, 30, WITHIN_LAST_SECOND_MS),
        (9, None, 10, 2, 3, NOON_MS),
        (10, 103, 20, 2, 8, BEFORE_DAY_START_MS),
        (11, 104, 20, 3, None, NOON_MS),
        (12, 105, 20, 2, 15, NOON_MS),
    ],
    "answers": [
        (1, 201, 1, NOON_MS, 1, NOON_MS),
        (1, 201, 1, NOON_MS, 1, DAY_END_MS),
        (2, 202, 1, NOON_MS, 0, NOON_MS),
        (3, 203, 1, NOON_MS, 1, NEXT_DAY_START_MS),
        (5, 201, 1, BEFORE_DAY_START_MS, 1, DAY_START_MS),
        (2, 203, 0, 0, 1, NOON_MS),
        (10, None, 1, NOON_MS, 0, 0),
        (1, 202, 1, WITHIN_LAST_SECOND_MS, 0, 0),
        (99, 204, 0, 0, 1, NOON_MS),
        (99, None, 0, 0, 1, NOON_MS),
    ],
}

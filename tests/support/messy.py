"""A small dirty dataset: nulls, duplicates, orphaned foreign keys, skew and irregular timestamps.

All names and phone numbers are made up for the tests.
"""

from __future__ import annotations

from random import Random

from chalkline.functions.dates import DAY_MS, HOUR_MS
from chalkline.operators.reports import SCHOOL_REPORT_COLUMNS, TEACHER_REPORT_COLUMNS
from tests.support.tables import ms

SCHOOLS = 90
CLASSES = 70
USERS = 500
TEACHERS = 30
HOMEWORKS = 60
ASSIGNMENTS = 400

_WEEK_START_MS = ms("2024-01-15")
_AREA_NAMES = [
    "North",
    "far NORTH",
    "Northport",
    "South",
    "PORT_1",
    "100% 市",
    "",
    None,
]
_SCHOOL_NAMES = ["Elm School", " school", "ÉCOLE Vel", "Oakschool", "槐中学", "", None]
_PERSON_NAMES = ["Vel Oru", "KAVELI", " velix ", "Éru_Tam", "岚汐", "", None]


def generate_messy_tables(seed: int) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    assignments = [
        (
            i,
            rng.id(TEACHERS),
            rng.id(CLASSES),
            rng.id(HOMEWORKS),
            rng.of(None, 0, 20, 31),
        )
        + (rng.time(),)
        for i in range(1, ASSIGNMENTS + 1)
    ]
    creation_times = {row[0]: row[-1] for row in assignments}
    answers = rng.repeats([rng.answer(creation_times) for _ in range(3000)])
    return {
        "areas": list(enumerate(_AREA_NAMES, 1)),
        "schools": [
            (
                i,
                rng.of(*_SCHOOL_NAMES),
                rng.id(8),
                rng.of(3, 3, 5, 6, 99, None),
                rng.id(8),
            )
            for i in range(1, SCHOOLS + 1)
        ],
        "classes": [
            (i, rng.id(SCHOOLS), rng.of(None, 7, 8)) for i in range(1, CLASSES + 1)
        ],
        "class_members": rng.repeats(
            [(rng.id(USERS), rng.id(CLASSES)) for _ in range(120)]
        ),
        "users": [rng.user(i) for i in range(1, USERS + 1)],
        "activations": rng.repeats([(rng.id(USERS), rng.time()) for _ in range(700)]),
        "homeworks": [
            (i, rng.of(None, 0, -1, *range(1, 15))) for i in range(1, HOMEWORKS + 1)
        ],
        "assignments": assignments,
        "answers": answers,
        "answer_changes": rng.repeats(
            [rng.change(i, answers, creation_times) for i in range(400)]
        ),
        "report_requests": [rng.request(i) for i in range(60)],
    }


class _RandomDataGenerator(Random):
    def of(self, *values):
        return self.choice(values)

    def id(self, max_id: int) -> int | None:
        """Return a skewed foreign key: 1 about a third of the time, sometimes null or orphaned."""
        return self.choices(
            [1, None, max_id + 7, self.randint(1, max_id)], [33, 4, 3, 60]
        )[0]

    def flag(self) -> int | None:
        return self.choices([1, 0, 2, None], [75, 17, 4, 4])[0]

    def time(self) -> int | None:
        """Return a timestamp, usually near the default week and often at a day boundary."""
        day_ms = _WEEK_START_MS + DAY_MS * self.of(
            self.randint(-7, 7), self.randint(-35, 68)
        )
        boundary_offset = self.of(0, DAY_MS - 1000, DAY_MS - 999, DAY_MS - 1) - self.of(
            0, 0, 8 * HOUR_MS
        )
        invalid_time = self.of(None, 0, -5, day_ms // 1000)
        return self.choices(
            [day_ms + self.randrange(DAY_MS), day_ms + boundary_offset, invalid_time],
            [65, 27, 8],
        )[0]

    def after(self, base_ms: int | None) -> int | None:
        if not base_ms or self.random() < 0.35:
            return self.time()
        delays_ms = [0, -1, 1_800_000, 1_800_001, DAY_MS, DAY_MS + 1, 7 * DAY_MS]
        return base_ms + self.of(self.choice(delays_ms), self.randrange(3 * DAY_MS))

    def phone(self) -> str | None:
        number = f"000-{self.randrange(900)}"
        variants = [number, f"{number} ", "000-placeholder", "", None]
        return self.choices(variants, [55, 3, 20, 2, 20])[0]

    def repeats(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows

    def user(self, user_id: int) -> tuple:
        role = (
            self.of(1, 1, 1, 0)
            if user_id <= TEACHERS
            else self.of(0, 0, 0, 3, 3, 2, None)
        )
        account = (user_id, self.id(SCHOOLS), role, self.flag(), self.time())
        phones = (self.phone(), self.phone(), self.phone())
        return (*account, *phones, self.of(*_PERSON_NAMES), self.of(None, 1, 2))

    def answer(self, creation_times: dict[int, int | None]) -> tuple:
        assignment_id = self.id(ASSIGNMENTS)
        upload_ms = self.after(creation_times.get(assignment_id))
        return (
            assignment_id,
            self.id(USERS),
            self.flag(),
            upload_ms,
            self.flag(),
            self.after(upload_ms),
        )

    def change(
        self, change_id: int, answers: list[tuple], creation_times: dict
    ) -> tuple:
        new_answer = self.answer(creation_times)
        answer_key = self.of(
            new_answer, self.choice(answers), self.choice(answers[:30])
        )[:2]
        operation = self.of("put", "put", "put", "delete", "delete", "touch", "PUT")
        values = (None,) * 4 if operation == "delete" else new_answer[2:]
        return (
            change_id - 100,
            operation,
            ms("2024-03-18") + 1000 * change_id,
            *answer_key,
            *values,
        )

    def request(self, request_id: int) -> tuple:
        report_type = self.choices(
            ["school", "teacher", "School", None], [10, 10, 1, 1]
        )[0]
        start = _WEEK_START_MS // 1000 + self.randrange(-10 * 86400, 3 * 86400)
        end = start + self.randrange(-86400, 30 * 86400)
        date_ranges = [(start, end), (None, end), (start, 0), (-5, end), (start, 2**62)]
        search_terms = [
            ("north", "%"),
            ("PORT", "_", "市"),
            ("école", " school"),
            ("\tVEL\0", " ", "_"),
        ]
        filters = [
            self.of(None, None, None, "", "0", self.choice(terms))
            for terms in search_terms
        ]
        column = self.choice(
            TEACHER_REPORT_COLUMNS
            if report_type == "teacher"
            else SCHOOL_REPORT_COLUMNS
        )
        edge_case_sort = self.of(
            None, "", "-", f"--{column}", column.upper(), "phone", "-phone"
        )
        sort_by = self.of(column, f"-{column}", edge_case_sort)
        page = self.of(None, -1, 1, 1, 2, 2**31 - 1)
        start, end = self.choices(date_ranges, [16, 1, 1, 1, 1])[0]
        return (request_id, report_type, start, end, *filters, sort_by, page)

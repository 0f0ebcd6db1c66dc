"""A small test catalog of edge-case values that commonly break data jobs.

All names, addresses and malformed lines are synthetic. Rows are sampled from short lists of edge
cases with a fixed seed, to cover many combinations of ties, duplicates and nulls.
"""

import datetime
import random
from decimal import Decimal

from castlake import catalog
from castlake.queries.inputs import FEATURED_TITLE
from castlake.schema import TableSpec
from tests.support import make_timestamp

ALL_TABLES = (
    *catalog.SOURCE_TABLES,
    catalog.FILM_INSERTS,
    catalog.CAST_INSERTS,
    catalog.DUMP_LINES,
    catalog.LOADED_FILMS,
    catalog.FILM_CHANGES,
    catalog.CAST_CHANGES,
    catalog.SOURCE_JOURNAL,
    catalog.IMPORTED_ACTORS,
    catalog.IMPORTED_CREDITS,
    catalog.ACTOR_REVIEWS,
)

FILM_IDS = [-5, 0, *range(1, 50), 2**40, 2**62]
ACTOR_IDS = [-3, *range(1, 30), 2**62]
MISSING_IDS = [900, 901]
CHANGE_IDS = [index * 2**33 for index in range(-2, 120)]

TITLES = [
    *("Dunkirk", "dunkirk", "Dunkirk ", FEATURED_TITLE, "Velmodra\u2019s Lantern"),
    *(
        "",
        " ",
        "NULL",
        "\\N",
        "\\.",
        "back\\tslash\\",
        "tab\tand\nline\r",
        '"a", b',
        "%_",
    ),
    *(
        "Été  Noir",
        " été noir",
        "E\u0301te\u0301 Noir",
        "\U0001f3ac" * 255,
        "\uff5e",
        "x" * 256,
    ),
]
DATES = [
    None,
    *map(
        datetime.date.fromisoformat,
        ["1900-01-01", "1996-02-29", "1996-03-01", "1996-03-02"],
    ),
    *map(
        datetime.date.fromisoformat,
        ["2000-12-31", "2001-01-01", "2026-03-01", "2099-12-31"],
    ),
]
PRICES = [None, *map(Decimal, ["-1.00", "0.00", "0.50", "9.99", "999.99"])]
CERTIFICATES = [None, "", "all", "12+ ", "ALL        ", *catalog.CERTIFICATES]
SCORES = [
    None,
    None,
    *map(Decimal, "0.0 0.9 1.0 2.9 3.0 3.9 4.0 4.4 4.5 5.0 5.1".split()),
]
CATEGORIES = ["Farce", "Farce", "farce", "Farce ", "", "Food, Drink", "Poème", "c" * 51]
NAMES = [
    *(
        "Ann Lee",
        "Ann Lee",
        " ANN  lee",
        "Ann\tLee",
        "Ann Le",
        "Anne Lee",
        "nn Lee",
        "Nan Lee",
    ),
    *("", " ", "a", "b", "Zoë", "Zoe", "Zoe\u0308", "Zo\U0001f3ac", "\uff5e"),
    *("O'Neil, Jr.", "n" * 256),
]
EMAILS = [
    None,
    "",
    " ",
    "@",
    "a@",
    "@b.test",
    "a@@b.test",
    "plain",
    "A@B.test ",
    "a@b.test",
]

RAW_DATE_STRINGS = [
    "2021",
    "2023-02-29",
    "31/12/2019",
    "0000-01-01",
    "2020-1-5",
    "2020-01-05\n",
    "",
]
RAW_NUMBER_STRINGS = [
    *("", ".", "+", "1e0", "4,5", "4 5", "4\t", "\u0664", "NaN", "9" * 45),
    *("999.995", "-999.995", "9.95", "5.05", "0.94"),
]

DUMP = [
    "-- a comment",
    "1\tOutside any block",
    "COPY public.actors (actor_id, actor_name) FROM stdin;",
    *(
        "1\tAnn Lee",
        "1\tAnn Lee",
        "2\t",
        "2\t\\N",
        "\\N\tNobody",
        "x\tBad id",
        "3",
        "4\ta\tb",
        "",
    ),
    "700\t\\\\t is no tab, \\\\\\t is, \\\\N is text and \\q stays",
    "COPY public.films (film_id, title, release_date, price, rating, user_rating) FROM stdin;",
    "1\tNULL\t1996-02-29\t0.50\t\t4.0",
    "1\t two\\nlines\\r \t\\N\t\\N\t\\N\t\\N",
    "2\tBad day\t2023-02-29\t1.00\tALL\t4.0",
    "3\tToo dear\t2023-02-28\t1000.00\tALL\t4.0",
    "99999999999999999999\tHuge id\t\\N\t\\N\t\\N\t\\N",
    "COPY public.films",
    "\\.",
    "\\.",
    "5\tAfter the end\t\\N\t\\N\t\\N\t\\N",
    "COPY public.films_archive (film_id) FROM stdin;",
    "6\tOther table\t\\N\t\\N\t\\N\t\\N",
    *(
        "\\.",
        "COPY shop.1 (b, select) FROM stdin;",
        "\t\\N",
        "COPY shop.1 (b, b) FROM stdin;",
    ),
    *(
        "COPY shop.1 (a, b) FROM stdin;",
        "x\t\U0001f3ac",
        "COPY shop.unused (a) FROM stdin;",
    ),
    "COPY public.film_actors (film_id, actor_id) FROM stdin;",
    *(f"{film_id}\t1" for film_id in range(12)),
    "1\t\\N",
]


def generate_edge_case_tables(seed: int = 7) -> dict[TableSpec, list[tuple]]:
    generator = _RandomDataGenerator(seed)
    films = [(film_id, *generator.film_values()) for film_id in FILM_IDS]
    films[3] = (films[3][0], FEATURED_TITLE, *films[3][2:])
    film_actors = generator.links()
    tables = {
        catalog.USERS: [generator.user(user_id) for user_id in range(-2, 60)],
        catalog.FILMS: films,
        catalog.FILM_CATEGORY: [
            (
                i * 3,
                generator.choice([None, *FILM_IDS, *MISSING_IDS]),
                generator.choice(CATEGORIES),
            )
            for i in range(130)
        ],
        catalog.ACTORS: [
            (actor_id, NAMES[i % len(NAMES)]) for i, actor_id in enumerate(ACTOR_IDS)
        ],
        catalog.FILM_ACTORS: film_actors,
        catalog.FILM_INSERTS: generator.with_copies(
            [generator.typed_film(row_id) for row_id in range(150)]
        ),
        catalog.CAST_INSERTS: generator.with_copies(
            [generator.offered_link(row_id) for row_id in range(150)]
        ),
        catalog.DUMP_LINES: [
            (index * index - 9, line) for index, line in enumerate(DUMP)
        ],
        catalog.LOADED_FILMS: generator.with_copies(
            [generator.loaded(films) for _ in range(70)]
        ),
        catalog.FILM_CHANGES: generator.with_copies(
            [generator.film_change(i, films) for i in CHANGE_IDS]
        ),
        catalog.CAST_CHANGES: generator.with_copies(
            [generator.cast_change(i, film_actors) for i in CHANGE_IDS]
        ),
    }
    for records in tables.values():
        generator.shuffle(records)
    return tables | {
        catalog.SOURCE_JOURNAL: generator.with_copies(generator.journal(tables)),
        catalog.IMPORTED_ACTORS: list(enumerate(NAMES, 5000)),
        catalog.IMPORTED_CREDITS: [
            (film_id, 5000 + film_id % 9) for film_id, _ in film_actors
        ],
        catalog.ACTOR_REVIEWS: [
            (1, 5000, 1, "same"),
            (2, 5000, 1, None),
            (3, 5001, 2, "unsure"),
        ],
    }


class _RandomDataGenerator(random.Random):
    def mostly(
        self, common_values: list, rare_values: list, rare_probability: float = 0.1
    ):
        return self.choice(
            rare_values if self.random() < rare_probability else common_values
        )

    def with_copies(self, records: list[tuple]) -> list[tuple]:
        return records + self.sample(records, 10) + records[:1] * 30

    def film_values(self) -> tuple:
        return tuple(map(self.choice, (TITLES, DATES, PRICES, CERTIFICATES, SCORES)))

    def user(self, user_id: int) -> tuple:
        email = self.mostly([f"u{n}@É.example" for n in range(30)], EMAILS, 0.4)
        first_name = self.choice([None, "", "Éa", " éa ", "Éa", "f" * 51])
        return (
            user_id,
            first_name,
            self.mostly(["Lee"], [None, " "]),
            email,
            self.choice(DATES),
        )

    def links(self) -> list[tuple]:
        """Generate film-actor pairs that cover skew and graph edge cases.

        Includes a hot actor key, a hot film key, films with identical casts, orphaned foreign keys,
        a chain and an isolated component.
        """
        film_ids = FILM_IDS[:32] + MISSING_IDS
        actor_ids = ACTOR_IDS[:18] + MISSING_IDS
        pairs = {(self.choice(film_ids), self.choice(actor_ids)) for _ in range(90)}
        pairs |= {(film_id, 1) for film_id in film_ids[::2]} | {
            (2**62, actor_id) for actor_id in actor_ids
        }
        pairs |= {(f, a) for f in (33, 34, 35) for a in (2, 3, 4, 2**62)} | {
            (35, 5),
            (2, 2),
        }
        pairs |= {
            (36 + step, 17 + step + offset) for step in range(4) for offset in (0, 1)
        }
        return sorted(pairs | {(45, 25), (45, 26), (46, 26)})

    def typed_film(self, row_id: int) -> tuple:
        max_length_title = "t" * 255
        return (
            row_id,
            self.randrange(70),
            self.mostly(
                ["", " A ", max_length_title + "  ", "\U0001f3ac" * 255],
                [None, max_length_title + "\t"],
            ),
            self.mostly([None, "2024-02-29", " 1500-03-01 "], RAW_DATE_STRINGS),
            self.mostly(
                [None, "+7.5", ".99", " 008. ", "-0.005", "999.994"],
                RAW_NUMBER_STRINGS,
                0.2,
            ),
            self.mostly([None, "", "12+" + " " * 9], ["UNASSESSED!"]),
            self.mostly([None, "0.95", "5.04", "4", "3.949 "], RAW_NUMBER_STRINGS, 0.2),
        )

    def offered_link(self, row_id: int) -> tuple:
        film_id = self.mostly(list(range(42, 50)), [None, *MISSING_IDS], 0.06)
        actor_id = self.mostly(list(range(25, 30)), [None, *MISSING_IDS], 0.06)
        return (row_id, self.randrange(60), film_id, actor_id)

    def loaded(self, films: list[tuple]) -> tuple:
        row = list(self.choice(films))
        replacements = [
            self.choice([None, *MISSING_IDS]),
            None,
            *self.film_values()[1:],
        ]
        for index in self.sample(range(len(row)), self.choice([0, 0, 1, 2])):
            row[index] = replacements[index]
        return (*row, make_timestamp(days=self.randrange(2)))

    def change(self, change_id: int, row: tuple) -> tuple:
        """Generate a CDC event for ``row``.

        Commit timestamps can tie, be exactly one day apart, or be out of change ID order.
        """
        hours = self.choice([0, 1, 23, 24, 25, 48])
        seconds = self.choice([0, 0, 1, -1])
        committed_at = make_timestamp(hours=hours, seconds=seconds)
        lag = datetime.timedelta(
            seconds=self.choice([-2, 0, 0.25, 3600, 3600.000001, 400_000])
        )
        change_type = self.choice(["insert", "insert", "update", "delete", "DELETE"])
        return (change_id, change_type, *row, committed_at, committed_at + lag)

    def film_change(self, change_id: int, films: list[tuple]) -> tuple:
        film_id, *values = self.mostly(films[:25], films[2:3], 0.35)
        values = self.mostly([values], [self.film_values(), (None,) * 5], 0.6)
        return self.change(change_id, (self.mostly([film_id], MISSING_IDS), *values))

    def cast_change(self, change_id: int, film_actors: list[tuple]) -> tuple:
        new_pair = (
            self.choice([1, 1, 47, *MISSING_IDS]),
            self.choice(ACTOR_IDS + MISSING_IDS),
        )
        return self.change(change_id, self.mostly(film_actors[:60], [new_pair], 0.5))

    def journal(self, tables: dict[TableSpec, list[tuple]]) -> list[tuple]:
        """Generate interleaved transactions on shared keys that commit, roll back or stay open."""
        entries = []
        for step in range(160):
            spec = self.choice(catalog.SOURCE_TABLES)
            key_row, value_row = (
                dict(zip(spec.names, self.choice(tables[spec][:12]))) for _ in range(2)
            )
            payload = {
                **value_row,
                spec.key[0]: key_row[spec.key[0]],
                "table_name": spec.name,
            }
            operation = self.choice(["insert", "update", "delete"])
            entries.append(
                {
                    **payload,
                    "txn_id": step // 4 + self.randrange(3),
                    "entry_type": operation,
                }
            )
            if step % 4 == 3:
                outcome = self.mostly(["commit"], ["rollback"], 0.25)
                entries.append({"txn_id": step // 4, "entry_type": outcome})
        log_entries = [
            {**e, "entry_id": n, "logged_at": make_timestamp(seconds=n)}
            for n, e in enumerate(entries)
        ]
        return [
            tuple(map(entry.get, catalog.SOURCE_JOURNAL.names)) for entry in log_entries
        ]

"""Source table builders for tests. All names, numbers and addresses are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from caretally import vocabulary as words
from caretally.sources.tables import ROW_TABLES, SCHEMAS

HOME, OTHER_ORG = 9000000000017, 9000001000020

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}


def build_arrow_table(name, rows):
    """Build an Arrow table from dicts. Rows default to the home organisation and sequential ``seq`` and ``file_id``."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
    )
    defaults = {
        "org_id": HOME,
        "loaded_at": datetime(2024, 1, 22, 12),
        "source": "feed",
        "file_name": "export",
    }
    return pa.Table.from_pylist(
        [{**defaults, "seq": n, "file_id": n, **row} for n, row in enumerate(rows, 1)],
        schema,
    )


def write_tables(folder, **tables):
    """Write each source table as a single Parquet file and return the folder path. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def append_table_file(folder, name, rows, extra_columns=None):
    """Simulate a new load by adding a file to a table directory. ``extra_columns`` maps undeclared columns to values."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = build_arrow_table(name, rows)
    for column, values in (extra_columns or {}).items():
        arrow_table = arrow_table.append_column(column, [values])
    pq.write_table(
        arrow_table, table_dir / f"load-{len(list(table_dir.iterdir())):03}.parquet"
    )


def make_booking(name, slot, status=words.ATTENDED, **more):
    patient = f"101 {name}, 1950"
    slot_ts = datetime.fromisoformat(slot)
    return {
        "unit": "ОСП 1",
        "room": "1",
        "patient": patient,
        "slot_ts": slot_ts,
        "status": status,
        **more,
    }


def make_prescription(name, issued_on, facility="ОСП 1 Терапия", **more):
    return {"patient": name, "issued_on": issued_on, "facility": facility, **more}


def checkup(closed_on, facility="ОСП 1 Терапия", **more):
    passed_exam_fields = {
        "close_reason": words.EXAM_PASSED,
        "exam_type": words.COUNTED_EXAM_TYPES[0],
    }
    return {
        "closed_at": f"{closed_on} 09:00:00",
        "facility": facility,
        **passed_exam_fields,
        **more,
    }


EDGE_CASE_FACILITIES = [
    "ОСП 1 Терапия",
    "ОСП 1 терапия",
    "ОСП 12",
    "ОСП 9",
    "ОСП №3",
    " ОСП 4",
    "осп 2",
    "Корпус\nОСП 5",
    "ЦАОП ОСП 2",
    "Кабинет ЦАОП",
    "ЗГП, бывшая Лудовская РБ",
    "Ленинградская, 9",
    'Пункт "Верфь" 1/2',
    'пункт "верфь" 1/2',
    "a=b%20c\r\n[d]*\\ ",
    "Очень длинное имя " * 25,
    "__HIVE_DEFAULT_PARTITION__",
    "007",
    "",
    words.TOTAL,
    words.NOT_STATED,
]
MALFORMED_TIMESTAMPS = [
    "",
    "н/д",
    "31.02.2024 09:00:00",
    "16.01.2024 24:00:00",
    "16.01.2024 09:00:60",
    "16.01.24 09:00:00",
    " 16.01.2024 09:00:00",
    "16.01.2024 09:00:00\n",
    "2024-01-16 09:00:00",
    "01/16/2024",
    "0000-00-00",
    "١٦.٠١.٢٠٢٤ 09:00:00",
]
EXTREME_TIMESTAMPS = ["05.01.0024 10:00:00", "30.12.9999 23:59:59"]


def generate_edge_case_rows(seed=0, size=400):
    """Generate rows for every table from small pools of edge-case values, so keys collide and every rule is exercised."""
    rng = random.Random(seed)

    def one_of(*values):
        return lambda: rng.choice(values)

    def generate_timestamp():
        if rng.random() < 0.02:
            return datetime(2024, 3, 10, 2, 30)
        days_back = rng.choice(
            [rng.randint(-2, 9), rng.randint(-2, 9), rng.randint(0, 45)]
        )
        time_of_day = rng.choice([0, 59, 21_600, 34_200, 34_201, 86_399])
        return datetime(2024, 1, 22) + timedelta(days=-days_back, seconds=time_of_day)

    def make_time_text_generator(*formats, timestamp_generator=generate_timestamp):
        generate_edge_case = one_of(*MALFORMED_TIMESTAMPS, *EXTREME_TIMESTAMPS)
        return lambda: (
            generate_edge_case()
            if rng.random() < 0.09
            else timestamp_generator().strftime(rng.choice(formats))
        )

    def days_ago(*choices):
        return lambda: datetime(2024, 1, 22) - timedelta(days=rng.choice(choices))

    generate_time_text = make_time_text_generator(
        "%d.%m.%Y %H:%M:%S", "%-d.%-m.%Y %-H:%-M:%-S"
    )
    lenient_formats = (
        "%d.%m.%Y",
        "%-d.%-m.%Y",
        "%d.%m.%Y %H:%M",
        "%d.%m.%Y %H:%M:%S",
        "%Y-%m-%d",
        "%Y-%-m-%-d",
    )
    generate_exam_date = make_time_text_generator(
        *lenient_formats,
        timestamp_generator=days_ago(-3, 0, 1, 4, 11, 30, 729, 730, 731),
    )
    generate_surname = one_of(
        "Ёлкин", "Ёлкин", "ЁЛКИН", "Елкин", "Зуева", "Зуев", "Зуев ", "Li😀", "Li～", ""
    )
    generate_given_name = one_of("Иван", "Иван", "Ян")
    generate_patronymic = one_of("Ильич", "Ильич", "И,льич")

    def generate_full_name():
        template = rng.choice(
            ["{} {} {}"] * 6 + ["{} {}", " {} {} {}", "{}\N{NO-BREAK SPACE}{} {}"]
        )
        return template.format(
            generate_surname(), generate_given_name(), generate_patronymic()
        )

    generate_date = one_of(date(2020, 5, 1), date(2022, 1, 22), date(2023, 12, 1))
    column_generators = {
        "org_id": one_of(HOME, HOME, HOME, OTHER_ORG),
        "facility": one_of(*EDGE_CASE_FACILITIES, *EDGE_CASE_FACILITIES[:2] * 6),
        "doctor": one_of(
            "Лев Ли",
            "Лев Ли",
            "ЛЕВ ЛИ",
            "Лев Л",
            "Лев Ил",
            "Лев Лия",
            "Ой Ан",
            "",
            "Я",
            'a,"b"',
        ),
        "unit": one_of(
            "ОСП 1",
            "ОСП 1",
            "ОСП 2 [А] [Б]",
            "ОСП 2",
            "ОСП 3[В]",
            " [Г]",
            "ПОДЫТОГ",
            "за день: ИтОг",
        ),
        "room": one_of("1", "2", ""),
        "patient": generate_full_name,
        "surname": generate_surname,
        "last_name": generate_surname,
        "given_name": generate_given_name,
        "first_name": generate_given_name,
        "patronymic": generate_patronymic,
        "middle_name": generate_patronymic,
        "patient_short": lambda: generate_surname() + rng.choice([" И.И.", ""]),
        "record_no": one_of("001", "002", "1"),
        "insurance_no": one_of("1-1", "11", "1 1", "2-2", "3-3", "4", "- ", ""),
        "slot_ts": generate_timestamp,
        "issued_on": make_time_text_generator(*lenient_formats),
        "visit_date": make_time_text_generator(
            "%Y-%m-%d",
            "%Y-%-m-%-d",
            timestamp_generator=days_ago(-1, 0, 19, 20, 29, 30, 59, 60, 89, 120),
        ),
        "created_at": one_of(
            "10.01.2024 09:00:00", "10.1.2024 9:0:0", "11.01.2024 09:00:00", "н/д"
        ),
        "diagnosed_at": one_of("10.01.2024 09:00:00", "10.1.2024 9:0:0", "н/д"),
        "exam_dates": lambda: ", ".join(
            generate_exam_date() for _ in range(rng.choice([0, 1, 1, 3]))
        ),
        "birth_date": one_of(date(1950, 1, 1), date(1899, 12, 31)),
        "birth_year": one_of(1950, 1951),
        "age": one_of(17, 18, 55, 56, 60, 61, 999),
        "removed_on": one_of(None, None, None, date(2023, 1, 1)),
        "died_on": one_of(*[None] * 9, date(2023, 1, 1)),
        "close_reason": one_of(*[words.EXAM_PASSED] * 5, "Отказ"),
        "exam_type": one_of(*words.COUNTED_EXAM_TYPES * 3, "Иной"),
        "sex": one_of(words.FEMALE, words.MALE, "м"),
        "diagnosis": one_of("E10.9", "I11", "J4", "K93.1", "K94", "i11", "G20"),
        "diagnosis_match": one_of(words.YES, words.YES, "да"),
        "outcome": one_of(words.ADMITTED, "Дома"),
        "certificate_no": one_of(None, None, None, "7", "", " "),
        "required": one_of(1, 1, 1, 0, 2),
        "quantity": one_of(1.0, 0.0, -0.0, -1.5, 1e18),
    }
    statuses = (
        words.ATTENDED,
        words.NO_SHOW,
        words.NO_SHOW,
        words.CANCELLED,
        words.RESCHEDULED,
        words.PLANNED,
        "неявка",
    )
    table_overrides = {
        "bookings": {
            "patient": lambda: rng.choice(
                ["1 {}, 1950", "1 {}, 1950", "2 {}", "{}"]
            ).format(generate_full_name()),
            "status": one_of(*statuses),
        },
        "checkups": {
            "patient": generate_surname,
            "status": one_of("Закрыта", "Открыта", words.ANNULLED),
        },
    }

    def generate_value(table, column, dtype):
        if column == "loaded_at":
            return generate_timestamp()
        string_generator = (
            generate_time_text if column.endswith("_at") else one_of("a", "b", "")
        )
        fallback = {
            "string": string_generator,
            "bigint": one_of(0, 0, 1, 7),
            "date": generate_date,
        }.get(dtype)
        generator = (
            table_overrides.get(table, {}).get(column)
            or column_generators.get(column)
            or fallback
        )
        return None if rng.random() < 0.06 else generator()

    def generate_rows(table):
        columns = {
            column: dtype for column, dtype in SCHEMAS[table].items() if column != "seq"
        }
        rows = [
            {
                column: generate_value(table, column, dtype)
                for column, dtype in columns.items()
            }
            for _ in range(size)
        ]
        for _ in range(size // 3):
            updated_columns = rng.choice(
                [["loaded_at"], ["loaded_at", "status", "certificate_no"]]
            )
            updates = {
                name: generate_value(table, name, columns[name])
                for name in updated_columns
                if name in columns
            }
            rows.append(rng.choice(rows) | updates)
        return [
            row | {"seq": seq}
            for row, seq in zip(rows, rng.sample(range(-(2**40), 2**40), len(rows)))
        ]

    return {table: generate_rows(table) for table in ROW_TABLES}


def generate_edge_case_downloads():
    """Generate empty downloads with tied load timestamps on both sides of each age threshold."""
    timestamps = [
        datetime(2024, 1, day) - timedelta(seconds=offset)
        for day in (8, 22, 23)
        for offset in (0, 1)
    ]
    return [
        {"report": report, "source": source, "loaded_at": loaded_at, "content": b""}
        for report in ("care_cards", "bookings", "Care_cards")
        for loaded_at in timestamps
        for source in (str(loaded_at), str(loaded_at), "")
    ]

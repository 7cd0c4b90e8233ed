"""Small synthetic passenger tables with edge-case values for tests."""

import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

from musterkit.sources.tables import MANIFEST_HEADER
from tests.helpers import write_rows

NAMES = [
    "Aldern, Mr. Bo",
    "Aldern, Mrs. Cy (Di)",
    'Eskel, Miss. Fay "Gigi"',
    "Eskel, MR. Hob",
    "Ivor,  Dr . J. K. ",
    "No Comma. Here",
    "Lorn, no full stop",
    "Mott, Mr. Ned, Jr",
    "Mott, Sr, Mr. Ned",
    "a,",
    ",.",
    "",
    " ",
    "NA",
    "Osk,\u00a0Mr. Pim",
    "Quill,\nMrs. Ru\r\nSa\n",
    'Back\\slash\\", Mr. \\',
    "Wide， Mr. Comma",
    "Zöe, Señora. \U0001f600",
    "Long, Mr. " + 'x""y ' * 3_000,
    None,
]
EDGE_CASE_VALUES = {
    "survived": [0, 0, 0, 0, 1, 1, 1, 2, None],
    "pclass": [1, 2, 3, 3, 0, None],
    "full_name": NAMES,
    "sex": [
        "male",
        "male",
        "female",
        "female",
        "Male",
        "female ",
        "～",
        "\U0001f600",
        None,
    ],
    "age": [
        0.0,
        0.42,
        8.0,
        16.0,
        22.0,
        22.0,
        27.5,
        40.0,
        64.0,
        120.0,
        nan,
        inf,
        -inf,
        None,
    ],
    "sibsp": [0, 0, 1, 2, 2**31 - 1, None],
    "parch": [3, None],
    "ticket": ["BLOCK/1"] * 5 + ["007", "7", "A/5 21", "/", "a//b/", " 7", "", None],
    "fare": [0.0, 0.1, 0.2, 0.3, 6.4, 6.4, 7.25, 31.0, 512.3292, 1e-7, nan, inf, None],
    "cabin": ["C1", "C1 C2", "", " ", "none", None, None, None],
    "embarked": ["S", "S", "S", "C", "Q", "s", "Q ", "it's", None],
}
UNSEEN_VALUES = {
    "sex": ["", "unknown"],
    "embarked": ["", "Ö"],
    "age": [-1.0, 999.0],
    "fare": [-12.5, 2000.0],
    "ticket": ["ONLY NEW"],
}

# Raw CSV field values for each column type, as (valid, malformed) pairs.
INTEGER_FIELDS = (
    [
        "0",
        "1",
        "1",
        "1.0",
        '"1"',
        "+3",
        "-0",
        "007",
        "2147483647",
        "-2147483648",
        "",
        "NA",
        '""',
    ],
    [
        "1.5",
        "1.",
        " 1",
        "1e3",
        "2147483648",
        "9223372036854775808",
        "١",
        "na",
        '"1"x',
        "1\n",
    ],
)
DECIMAL_FIELDS = (
    ["22", "7.25", ".5", "5.", "-1e3", '"2E+2"', "", "NaN", "-1.#IND", '"#N/A N/A"'],
    ["inf", "1d", "0x10", ".", "1e", "7,25", "7.25 ", "--1"],
)
TEXT_FIELDS = (
    [
        "male",
        '"Doe, Ms. Jo ""Joey"""',
        'a"b',
        'a""b',
        ' "a"',
        '""""',
        "\\",
        '"\\"',
        "none",
        '"NA"',
    ],
    ['"open', '"a"b', '"a" ', '"""', "a,b"],
)
FIELD_KINDS = (
    [INTEGER_FIELDS] * 3 + [TEXT_FIELDS] * 2 + [DECIMAL_FIELDS] + [INTEGER_FIELDS] * 2
)
FIELD_KINDS += [TEXT_FIELDS, DECIMAL_FIELDS, TEXT_FIELDS, TEXT_FIELDS]


def _random_passenger(
    rng: random.Random, passenger_id: int, extra_values: dict[str, list]
) -> dict:
    row = {
        name: rng.choice(values + extra_values.get(name, []))
        for name, values in EDGE_CASE_VALUES.items()
    }
    if rng.random() < 0.2:
        row["ticket"] = f"T{passenger_id // 2}"
    return row | {"passenger_id": passenger_id}


def random_line(rng: random.Random) -> str:
    if rng.random() < 0.1:
        return rng.choice(
            ["", " ", MANIFEST_HEADER, MANIFEST_HEADER.lower(), "END;3", "," * 11]
        )
    fields = [
        rng.choice(malformed if rng.random() < 0.04 else valid)
        for valid, malformed in FIELD_KINDS
    ]
    if rng.random() < 0.7:
        fields[0] = str(rng.randrange(250, 350))
    return ",".join(fields[: 12 if rng.random() < 0.95 else 7])


def _random_lines(rng: random.Random) -> list[dict]:
    lines_by_file = {
        f"file_{i}.csv": [random_line(rng) for _ in range(3**i)] for i in range(7)
    }
    lines_by_file |= {"header_only.csv": [MANIFEST_HEADER], "broken_only.csv": ["END"]}
    day_offsets = [3, 3, 0, 9, 1, 1, 0, 20, 21]
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "delivered_at": datetime(2025, 3, 1, 23, 59, 59, 999_999)
            + timedelta(days=day_offset),
            "line_text": text,
        }
        for (file_name, lines), day_offset in zip(
            lines_by_file.items(), day_offsets, strict=True
        )
        for line_no, text in enumerate(lines, start=1)
    ]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    labelled = [_random_passenger(rng, i, {}) for i in [*range(300), -5, 2**40]]
    unlabelled = [_random_passenger(rng, i, UNSEEN_VALUES) for i in range(280, 420)]
    tables = {
        "passengers": labelled,
        "new_passengers": unlabelled + unlabelled[:10] + [unlabelled[50]] * 70,
        "manifest_lines": _random_lines(rng),
    }
    for table, rows in tables.items():
        rng.shuffle(rows)
        write_rows(data_dir / f"{table}.parquet", table, rows)

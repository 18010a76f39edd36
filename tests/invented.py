"""Small clinical tables for tests. All patients, notes and exports are synthetic."""

import itertools
import random
import string
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wardsight.sources.schemas import SCHEMAS, get_schema_ddl

BASE_TIME = datetime(2204, 12, 30, 6)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}
EXPORT_HEADER = [
    " subject_id | hadm_id | chartdate | charttime | unused | category | intime | text",
    "-----+-----+",
]


def timestamp_at(hours: float | None) -> datetime | None:
    """Return ``BASE_TIME`` offset by the given number of hours."""
    return None if hours is None else BASE_TIME + timedelta(hours=hours)


def words(prefix: str, count: int) -> list[str]:
    """Generate distinct lowercase words with the given prefix."""
    suffixes = itertools.islice(
        itertools.product(string.ascii_lowercase, repeat=3), count
    )
    return [prefix + "".join(suffix) for suffix in suffixes]


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with nulls."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[table_name].items()}
    )
    return pa.Table.from_pylist(rows, schema)


def make_dataframes(spark: SparkSession, **tables: list[dict]) -> dict[str, DataFrame]:
    """Build an in-memory source of DataFrames keyed by table name."""
    return {
        name: spark.createDataFrame(arrow_table(name, rows), get_schema_ddl(name))
        for name, rows in tables.items()
    }


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table to a source directory and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        append_parquet_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def append_parquet_file(
    data_dir: Path | str, table_name: str, rows: list[dict]
) -> None:
    """Atomically add a Parquet file to a source table, so a running stream never reads a partial file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table_name, rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def make_notes(*texts_by_admission: tuple[int | None, str | None]) -> list[dict]:
    """Build note rows from ``(hadm_id, text)`` pairs, with ``row_id`` starting at 1."""
    return [
        {
            "row_id": row_id,
            "subject_id": hadm_id or 0,
            "hadm_id": hadm_id,
            "charttime": timestamp_at(1),
            "text": text,
        }
        for row_id, (hadm_id, text) in enumerate(texts_by_admission, start=1)
    ]


def export_lines(**files: list[str]) -> list[dict]:
    """Build ``note_dump`` rows from a mapping of file names to lines."""
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": line}
        for file_name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def make_record_line(
    subject_id: object,
    text: str,
    charttime: str = "2100-01-01 08:00:00",
    hadm: object = 10,
) -> str:
    """Format the first line of an exported record."""
    return f" {subject_id} | {hadm} | 2100-01-01 00:00:00 | {charttime} | x | Nursing | 2100-01-01 06:00:00 | {text}"


def more_line(text: str) -> str:
    """Format a continuation line, whose first seven fields are blank."""
    return f"   |   |   |   |   |   |   | {text}"


def make_malformed_exports() -> dict[str, list[str]]:
    """Build deliberately malformed exports covering every kind of corruption the parser must tolerate."""
    return {
        "a.txt": [
            *EXPORT_HEADER,
            make_record_line(1, "alpha   +"),
            more_line("   +"),
            "NOTICE: a stray message inside a record",
            more_line("K+ low | recheck ++"),
            more_line("gamma é 😀"),
            more_line("a continuation whose first line is lost+"),
            more_line("and its end"),
            make_record_line(2, "ends in a plus +", charttime=""),
            make_record_line("1O4", "", charttime="2203-02-30 10:00:00", hadm="9" * 19),
            make_record_line(
                "\u0663", "\ttabs stay\t", charttime="2204-06-11 24:00:00", hadm="+5"
            ),
            make_record_line(
                "007", "year zero", charttime="0000-01-01 00:00:00", hadm="1\u2028"
            ),
            "(3 rows)",
            "(6 rows)",
            "   ",
            "",
        ],
        "b +%41.txt": [
            *EXPORT_HEADER,
            make_record_line(1, "alpha, exported again"),
            make_record_line(1, "cut off+"),
            " 1 | 2",
        ],
        "c.txt": ["(1 row)", make_record_line(9, "in the header"), "(0 rows) "],
        "d.txt": [*EXPORT_HEADER, "(0 rows)", ""],
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build all tables with ties, nulls, duplicates, orphaned keys, boundary values and one skewed admission."""
    rng = random.Random(3)
    common_words = words("w", 30)
    rare_words = words("r", 700)
    edge_case_words = [
        "Fever",
        "FEVER",
        "fever",
        "x-ray",
        "B12",
        "café",
        "\u212aelvin",
        "\u0130ce",
        "don't",
        "a",
        "the",
        "😀",
    ]
    large_id = 2**40

    patients = [
        {
            "subject_id": subject_id,
            "gender": rng.choice(["M", "F", "M", "F", "m", "M ", None]),
            "dob": rng.choice(
                [datetime(2130 + subject_id, 3, 1)] * 6 + [datetime(1904, 1, 1), None]
            ),
            "dod": rng.choice([None, datetime(2207, 1, 1)]),
        }
        for subject_id in range(1, 41)
    ]
    patients += [
        {
            "subject_id": 41,
            "gender": "M",
            "dob": datetime(2204, 12, 30) - timedelta(days=6570),
        },
        {
            "subject_id": large_id,
            "gender": "F",
            "dob": datetime(2204, 12, 30) - timedelta(days=6571),
        },
    ]
    subject_ids = [patient["subject_id"] for patient in patients] + [99]

    admissions, stays = [], []
    for subject_id, visit in itertools.product(subject_ids, range(2)):
        hadm_id = subject_id * 10 + visit
        admit_hour = 500 * visit
        if subject_id % 13 or visit:
            deathtime = timestamp_at(
                rng.choice([None, None, admit_hour + 90, admit_hour - 5])
            )
            admissions.append(
                {
                    "hadm_id": hadm_id,
                    "subject_id": subject_id,
                    "admittime": timestamp_at(admit_hour),
                    "deathtime": deathtime,
                }
            )
        offsets = (
            [0, 0]
            if subject_id == 1
            else [rng.choice([0, 0, 0, 5, 30, None]) for _ in range(rng.randint(1, 3))]
        )
        for offset in offsets:
            stay_hours = (
                300
                if subject_id == 1
                else rng.choice([12, 24, 24.001, 48, 100, 100, 260, -3, None])
            )
            in_hour = None if offset is None else admit_hour + offset
            out_hour = stay_hours and admit_hour + (offset or 0) + stay_hours
            care_unit = rng.choice(["MICU", "micu ", None])
            stay = {
                "subject_id": subject_id,
                "hadm_id": hadm_id,
                "first_careunit": care_unit,
            }
            stays.append(
                {
                    "row_id": len(stays),
                    **stay,
                    "intime": timestamp_at(in_hour),
                    "outtime": timestamp_at(out_hour),
                }
            )
    scores = [
        {**stay, "sapsii": rng.choice([None, *range(10, 70, 8)])} for stay in stays
    ]
    scores += [
        *scores[:6],
        {"subject_id": None, "intime": timestamp_at(0), "sapsii": 5},
    ]

    texts = [
        " ".join(rng.choices(common_words + edge_case_words, k=rng.randint(1, 14)))
        for _ in range(240)
    ]
    texts += [
        None,
        "",
        " 123 !",
        "I",
        "ALL IN CAPITALS",
        texts[0],
        "line\nbreak\ttab|waaa+waab",
    ]
    hadm_ids = (
        [10] * 45
        + [None] * 8
        + [12345] * 2
        + [subject_id * 10 for subject_id in subject_ids] * 2
        + [21, 31]
    )
    texts_by_admission = [(rng.choice(hadm_ids), text) for text in texts] + [
        (20, " ".join(rare_words + rare_words[600:])),
        (10, " ".join(rare_words)),
    ]
    notes = []
    for hadm_id, text in texts_by_admission:
        chart_hour = rng.choice(
            [-30, -2, 0, 3, 11.5, 12, 23.999, 24, 47, 48, 100, 171, None]
        )
        notes.append(
            {
                "row_id": large_id - 7 * len(notes),
                "subject_id": (hadm_id or 0) // 10 if rng.random() < 0.9 else 2,
                "hadm_id": hadm_id,
                "chartdate": rng.choice(
                    [datetime(2204, 12, 30), datetime(2205, 1, 1), None]
                ),
                "charttime": timestamp_at(chart_hour),
                "storetime": rng.choice(
                    [
                        None,
                        *[
                            timestamp_at((chart_hour or 0) + delay)
                            for delay in (1, 24, 42, 300)
                        ],
                    ]
                ),
                "category": rng.choice(["Nursing", "nursing", "Physician ", None]),
                "text": text,
            }
        )

    # The last topic and one term ("ray") have all-zero weights.
    weights = [
        {
            "term": term,
            "weights": [rng.choice([0.0, 0.0, 0.5, 1.25, 8.0]) for _ in range(34)]
            + [0.0],
        }
        for term in [
            *common_words[:24],
            *rare_words[:20],
            *words("unused", 6),
            "fever",
            "a",
            "elvin",
        ]
    ]
    return {
        "patients": patients,
        "admissions": admissions,
        "icustays": stays,
        "sapsiiicu": scores,
        "noteevents": notes,
        "note_dump": export_lines(**make_malformed_exports()),
        "stop_words": [
            {"term": term}
            for term in ["the", "the", "", "Fever", " ray", "waab", "as well"]
        ],
        "topic_weights": [*weights, {"term": "ray", "weights": [0.0] * 35}],
    }


def make_synthetic_study(n_patients: int = 400) -> dict[str, list[dict]]:
    """Build tables with notes from four disjoint topics. The first topic and severity correlate with mortality."""
    rng = random.Random(5)
    topics = [words(prefix, 15) for prefix in ("grave", "calm", "heart", "lung")]
    tables = {
        name: []
        for name in ("patients", "admissions", "icustays", "sapsiiicu", "noteevents")
    }
    for subject_id in range(n_patients):
        died = rng.random() < 0.35
        admit_hour = subject_id * 60
        ids = {"subject_id": subject_id, "hadm_id": 1000 + subject_id}
        deathtime = timestamp_at(admit_hour + 200) if died else None
        stay_times = {
            "intime": timestamp_at(admit_hour),
            "outtime": timestamp_at(admit_hour + rng.choice([20, 40, 100, 100])),
        }
        gender = rng.choice(["M", "F"] * 10 + [None])
        dob = datetime(rng.randint(2120, 2192), 1, 1)
        tables["patients"].append(
            {**ids, "gender": gender, "dob": dob, "dod": deathtime}
        )
        tables["admissions"].append(
            {**ids, "admittime": timestamp_at(admit_hour), "deathtime": deathtime}
        )
        tables["icustays"].append({**ids, "row_id": subject_id, **stay_times})
        tables["sapsiiicu"].append(
            {
                **ids,
                **stay_times,
                "sapsii": max(0, round(rng.gauss(52 if died else 28, 12))),
            }
        )
        for _ in range(rng.randint(2, 4)):
            topic = rng.choices(topics, [6 if died else 0.3, 1, 1, 1])[0]
            text = " ".join(rng.choices([*topic, "the"], k=rng.randint(40, 80)))
            row_id = len(tables["noteevents"])
            charttime = timestamp_at(admit_hour + rng.uniform(0, 26))
            tables["noteevents"].append(
                {**ids, "row_id": row_id, "charttime": charttime, "text": text}
            )
    return {
        **tables,
        "stop_words": [{"term": "the"}],
        "note_dump": export_lines(**make_malformed_exports()),
    }

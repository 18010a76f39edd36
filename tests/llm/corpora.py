"""Small test corpora. All words and texts are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

SYLLABLES = {
    "north": "ka ro sk vel tor und ber ja gr om st li".split(),
    "south": "ma li ció ne ña po re sa tu ez bo di".split(),
    "east": "ко ра ми ту ла ше ди но ва зе пу сы".split(),
}


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text into tokens on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, n_words: int, lang: str = "north") -> str:
    """Generate seeded random text from words of one to four syllables."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, n_edits: int, seed: object) -> str:
    """Replace ``n_edits`` randomly chosen words with random tokens."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = "".join(rng.choices("qwxyz", k=9))
    return " ".join(words)


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "north",
    source: str | None = "web",
) -> dict:
    """Build one row of the ``documents`` table."""
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or 0,
    }


def make_documents(
    texts: Iterable[str | None], start: int = 0, **columns: str | None
) -> list[dict]:
    """Build document rows with consecutive IDs."""
    return [
        make_document(doc_id, text, **columns)
        for doc_id, text in enumerate(texts, start)
    ]


def make_edge_case_documents() -> list[dict]:
    """Build documents with nulls, blank and very long texts, duplicate rows, and duplicate or extreme IDs."""
    duplicate_text = generate_text("shared", 60)
    return [
        *make_documents(
            [
                None,
                "",
                " \t\n\x0b\x0c\r",
                "\n\n",
                "one",
                "12 + 34",
                "😀   é ß \x00 İ K",
            ],
            1000,
        ),
        make_document(1010, generate_text("long", 180_000).replace(" ka ", "\n")),
        make_document(1011, "x" * 100_000),
        make_document(1012, "echo " * 3_000),
        make_document(1013, generate_text(1013, 40), lang=None),
        make_document(
            1014, generate_text(1014, 40, "south"), lang="south", source=None
        ),
        *[make_document(1015, generate_text(1015, 50))] * 3,
        make_document(1016, generate_text("one text", 30)),
        make_document(1016, generate_text("another text", 35)),
        make_document(None, generate_text("nameless", 30)),
        make_document(None, duplicate_text),
        make_document(2**62, duplicate_text),
        make_document(-5, duplicate_text),
        make_document(None, None, None, None),
    ]


def make_dataframe(
    spark: SparkSession, rows: list[dict], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with the rows spread across three partitions."""
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema)).repartition(3)


def write_corpus(
    data_dir: Path, documents: list[dict], benchmark_texts: Iterable[str | None] = ()
) -> str:
    """Write the ``documents`` and ``benchmark`` tables to a directory and return its path."""
    benchmark = [
        {"item_id": item_id, "text": text}
        for item_id, text in enumerate(benchmark_texts)
    ]
    pq.write_table(
        pa.Table.from_pylist(documents, DOCUMENTS_SCHEMA),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        pa.Table.from_pylist(benchmark, BENCHMARK_SCHEMA),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def rows_of(result: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts."""
    return result.toArrow().to_pylist()


def collect_by_doc_id(result: DataFrame) -> dict[int, dict]:
    """Collect a DataFrame into a dict of rows keyed by ``doc_id``."""
    return {row["doc_id"]: row for row in rows_of(result)}

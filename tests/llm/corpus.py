"""Small test corpora. All texts are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def generate_text(seed, n_words):
    """Generate synthetic text in which short words recur, as they do in real text."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa ti vo ze é an or ush el im pa".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def table(rows):
    """Build an Arrow documents table from tuples of ID, text and optional language and source."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )


def documents(spark, rows, clashing=()):
    """Return `table(rows)` as a DataFrame, adding a dummy column for each name in `clashing`."""
    arrow_table = table(rows)
    for name in clashing:
        arrow_table = arrow_table.append_column(
            name, pa.array(["junk"] * len(arrow_table), pa.string())
        )
    return spark.createDataFrame(arrow_table)


def read_sample_rows(data_dir, table_name="documents"):
    rows = pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()
    return [tuple(row.values()) for row in rows]


# Covers nulls in every column; empty, blank and very long texts; ties; and duplicate rows and IDs.
EDGE_CASE_ROWS = [
    (9001, None, "en", "a"),
    (9002, "", None, "a"),
    (9003, " \t\r\n\x0b\x0c\n", "en", None),
    (None, generate_text("no id", 40), "en", "b"),
    (None, None, None, None),
    (9004, generate_text("twice", 50), "de", "b"),
    (9004, generate_text("twice", 50), "de", "b"),
    (9005, generate_text("one id", 30), "de", "b"),
    (9005, generate_text("two texts", 30), "fr", "é"),
    (9006, generate_text("long", 60_000), "en", "a"),
    (
        9007,
        "Ünï\u00a0côdé 漢字\u3000🙂 İ\x1c\x00 #*$ <|endoftext|>  end \r\n",
        "en",
        "Z",
    ),
    (-9008, "word", "en", "a"),
]


def write_sample_with_edge_cases(data_dir, output_dir):
    """Write the sample documents plus the edge-case texts with unique IDs; return the directory."""
    edge_cases = [(-1 - i, row[1]) for i, row in enumerate(EDGE_CASE_ROWS)]
    pq.write_table(
        table([*read_sample_rows(data_dir), *edge_cases]),
        output_dir / "documents.parquet",
    )
    return str(output_dir)

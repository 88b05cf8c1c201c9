"""Test each pipeline stage against the stored output of the previous stage."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tests.llm.corpus import documents, generate_text, table, words
from waybill.llm import queries

FOOTER = "subscribe to the letter of our made up site"
CLEAN_DOCS = [
    (n, f"{generate_text(n, 300)}\n{FOOTER}", "en", f"s{n % 4}") for n in range(60)
]
# Synthetic low-quality documents: prose with a run of symbols after every word.
NOISY_DOCS = [
    (n, generate_text(n, 200).replace(" ", "$$$ "), "en", "s0") for n in range(100, 130)
]
EXACT_DUPLICATE = (200, CLEAN_DOCS[1][1], "en", "s1")
NEAR_DUPLICATE = (201, f"kalo mine {generate_text(2, 300)} rusa", "en", "s1")


def write_inputs(folder, rows):
    labelled_ids = [row[0] for row in rows if row in CLEAN_DOCS[:40] + NOISY_DOCS[:20]]
    labels = {
        "doc_id": labelled_ids,
        "quality": [int(doc_id < 100) for doc_id in labelled_ids],
    }
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    pq.write_table(pa.table(labels, schema), folder / "labels.parquet")
    pq.write_table(table(rows), folder / "documents.parquet")
    return str(folder)


def ids(stage_output):
    return Counter(stage_output["doc_id"].to_pylist())


@pytest.mark.parametrize(
    "query",
    [queries.quality_verdicts, queries.deduplicated_lines, queries.document_shards],
)
def test_expression_only_operators_have_no_python_plan_nodes(spark, small_dir, query):
    plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow", "RDD"))

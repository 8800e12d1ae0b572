"""Smoke tests for the CLI and for every corpus job on empty tables and ID-only rows."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tellerwatch.cli import main
from tellerwatch.llm import jobs
from tellerwatch.plans.catalog import discover_jobs
from tests.llm.corpus import DOCUMENT_SCHEMA
from tests.making import create_arrow_table

JOBS = discover_jobs(jobs)
TABLE_SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def write_blank_tables(data_dir: Path, n_rows: int) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        id_only_rows = [{schema.split()[0]: row_id} for row_id in range(n_rows)]
        pq.write_table(
            create_arrow_table(id_only_rows, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("rows", [0, 3])
@pytest.mark.parametrize("name", JOBS)
def test_job_returns_one_result_per_blank_row(spark, tmp_path, name, rows):
    actual = JOBS[name](spark, write_blank_tables(tmp_path, rows)).collect()
    expected = [] if JOBS[name] is jobs.nearest_embeddings else list(range(rows))
    assert sorted(row[0] for row in actual) == expected


def test_job_runs_from_cli(spark, tmp_path, output):
    main(["archived_pages", write_blank_tables(tmp_path, 2), "--output", output], JOBS)
    assert list(Path(output, "archives").glob("*.warc.gz"))

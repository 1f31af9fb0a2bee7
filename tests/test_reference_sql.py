"""Jobs compared with independent DuckDB SQL over the same tables."""

import pytest

from compare import duckdb_rows, same_rows
from tarmac.plans import landing_jobs, landing_reports, log_reports
from tarmac.plans.reference_sql import reference_queries

TABLES = ["landing_lines", "landing_files", "load_audit", "message_log", "committed_offsets", "target_offsets"]
JOBS = {**{n: getattr(landing_jobs, n) for n in dir(landing_jobs)},
        **{n: getattr(landing_reports, n) for n in dir(landing_reports)},
        **{n: getattr(log_reports, n) for n in dir(log_reports)}}


@pytest.mark.parametrize("name", sorted(reference_queries()))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, scale):
    tables_dir = f"{data_root}/{scale}"
    df = JOBS[name](spark, tables_dir)
    expected = duckdb_rows(tables_dir, reference_queries()[name], TABLES)
    got = [tuple(r) for r in df.collect()]
    assert same_rows(got, expected), (name, len(got), len(expected))

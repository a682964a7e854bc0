"""Estimates stay within their stated error of the exact counts."""

import os

import pytest

from keyloom.plans import validation
from tests.compare import duckdb_result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upload_ids_within_five_percent(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    got = {r.upload_id: (r.approx_ids, r.lines) for r in validation.approx_distinct_ids_per_upload(spark, path).collect()}
    _, exact = duckdb_result(
        path,
        """SELECT l.upload_id, count(DISTINCT CASE WHEN split_part(text, ',', 1) <> '' THEN split_part(text, ',', 1) END), count(*)
           FROM upload_lines l JOIN uploads u USING (upload_id)
           WHERE u.entity = 'hired_employees' AND l.text <> '' GROUP BY 1""",
    )
    assert set(got) == {u for u, _, _ in exact}
    for upload_id, ids, n in exact:
        assert got[upload_id][1] == n
        assert abs(got[upload_id][0] - ids) <= 0.05 * ids

"""Records that span several lines (all rows are made up)."""

import os

import pytest

from keyloom.operators import chunks
from keyloom.plans.ingest import ingest_bodies, seed_ledger
from keyloom.sources.bodies import read_upload_records
from keyloom.sources.tables import TableFolder, Workspace
from keyloom.spec import HIRED_EMPLOYEES
from tests.builders import write_tables

BODY = [
    '1,"Ann\n\nLee",2021-01-01T00:00:00Z,1,1',
    "",
    "2,Ben,2021-01-01T00:00:00Z,1,1",
    '3,"Cy ""C""\n",2021-01-01T00:00:00Z,1,1',
    '4,"too\nfew"',
    '5,"",2021-01-01T00:00:00Z,1,1',
    '6,"\nDi","2021-01-01T00:00:00Z","1\n",1',
]


def write_bodies(folder):
    for name, end in (("lf", "\n"), ("crlf", "\r\n"), ("cr", "\r")):
        os.makedirs(f"{folder}/upload_id={name}")
        with open(f"{folder}/upload_id={name}/body.txt", "w", encoding="utf-8", newline="") as file:
            file.write("\n".join(BODY).replace("\n", end))


@pytest.mark.parametrize("lines_per_range", [2, 100_000])
def test_quoted_line_ends_stay_in_their_record(spark, scratch, monkeypatch, lines_per_range):
    monkeypatch.setattr(chunks.running_sum, "__defaults__", (lines_per_range,))
    write_bodies(scratch)
    records = read_upload_records(spark, scratch).collect()
    for name in ("lf", "crlf", "cr"):
        assert [r.text for r in sorted(records) if r.upload_id == name] == BODY


def test_records_are_ingested_whole(spark, scratch):
    tables = {"jobs": [(1, "Clerk", "r0")], "departments": [(1, "Sales", "r0")], "hired_employees": [(7, "a b", None, 1, 1, "r0")]}
    t = TableFolder(spark, write_tables(spark, f"{scratch}/in", **tables))
    ws = Workspace(spark, f"{scratch}/ws")
    write_bodies(f"{scratch}/bodies")
    seed_ledger(t.runs, ws)
    result = ingest_bodies(spark, f"{scratch}/bodies", "hired_employees", {name: getattr(t, name) for name in ("jobs", "departments", "hired_employees")}, ws)
    names = {1: "Ann\n\nLee", 2: "Ben", 3: 'Cy "C"\n'}
    assert {r.id: r.name for r in result.tables["hired_employees"].collect()} == names | {7: "a b"}
    assert {(r.reason, r.text) for r in result.rejects.collect()} == {("malformed", BODY[4]), ("null_field", BODY[5]), ("orphan", BODY[6])}
    archive = result.archive(HIRED_EMPLOYEES.name).collect()
    assert len(archive) == 9 and {r.id: r.name for r in archive} == names

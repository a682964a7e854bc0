"""What the ingest jobs leave in the tables, stated as plain SQL over the
input tables (see ``validation_sql`` for the classification)."""

from keyloom.plans.validation_sql import (
    CLASSIFIED_AS_OF_CHUNK_SQL,
    CLASSIFIED_AS_OF_UPLOAD_SQL,
    CLASSIFIED_SQL,
    LAST_WRITE_WINS_SQL,
)

UPSERT_EMPLOYEES = """
SELECT id, name, datetime, department_id, job_id, run FROM hired_employees
WHERE id NOT IN (SELECT id FROM newest)
UNION ALL
SELECT id, name, datetime, department_id, job_id, run FROM newest"""

# Employee uploads applied against the dimensions as stored.
INGEST_HIRED_EMPLOYEES_SQL = CLASSIFIED_SQL + UPSERT_EMPLOYEES

INGEST_JOBS_SQL = CLASSIFIED_SQL + """
SELECT id, job, run FROM jobs WHERE id NOT IN (SELECT id FROM newest_dims WHERE entity = 'jobs')
UNION ALL
SELECT id, label AS job, run FROM newest_dims WHERE entity = 'jobs'"""

INGEST_DEPARTMENTS_SQL = CLASSIFIED_SQL + """
SELECT id, department, run FROM departments WHERE id NOT IN (SELECT id FROM newest_dims WHERE entity = 'departments')
UNION ALL
SELECT id, label AS department, run FROM newest_dims WHERE entity = 'departments'"""



def all_tables_sql(employees: str) -> str:
    """The three keyed tables in one, with these ``employees``."""
    return f"""
SELECT 'hired_employees' AS entity, id, name AS label, datetime, department_id, job_id, run FROM ({employees})
UNION ALL
SELECT 'departments', id, department, NULL, NULL, NULL, run FROM ({INGEST_DEPARTMENTS_SQL})
UNION ALL
SELECT 'jobs', id, job, NULL, NULL, NULL, run FROM ({INGEST_JOBS_SQL})"""


# All uploads in arrival order, facts checked against the dimensions as
# they stood when their upload was applied.
INGEST_BACKLOG_SQL = CLASSIFIED_AS_OF_UPLOAD_SQL + UPSERT_EMPLOYEES

# The same with one run per chunk of at most 1000 non-blank lines.
INGEST_LANDED_CHUNKS_SQL = CLASSIFIED_AS_OF_CHUNK_SQL + UPSERT_EMPLOYEES

# Every accepted employee line, one row per line.
PROCESSED_ARCHIVE_SQL = CLASSIFIED_SQL + """
SELECT id, name, datetime, department_id, job_id, run FROM accepted"""

# Replaying the archive into an empty table keeps the newest line per id.
ARCHIVE_REPLAY_SQL = LAST_WRITE_WINS_SQL

"""What the streaming jobs end with, stated as plain SQL over the input
tables: the same as the batch jobs over all uploads."""

from keyloom.plans.corrections_sql import ORPHAN_RETRY_SQL
from keyloom.plans.ingest_sql import INGEST_BACKLOG_SQL, all_tables_sql
from keyloom.plans.validation_sql import CLASSIFIED_SQL

STREAM_INGEST_SQL = INGEST_BACKLOG_SQL

# Late uploads and waiting employees end where a retry of all orphans does.
STREAM_LATE_UPLOADS_SQL = all_tables_sql(ORPHAN_RETRY_SQL)

STREAM_VALIDATION_SUMMARY_SQL = CLASSIFIED_SQL + """
SELECT entity, outcome, count(*) AS lines FROM outcomes GROUP BY entity, outcome"""

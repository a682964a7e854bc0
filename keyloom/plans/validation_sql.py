"""The validation rules stated as plain SQL, over tables registered under
their names (``uploads``, ``upload_lines``, ``departments``, ``jobs``,
``hired_employees``, ``runs``).

These statements are an independent, single-machine restatement of what
the Spark jobs return; the tests run them on small tables with DuckDB and
compare.  They tokenise a CSV line by matching a separator followed by a
field on the line with a comma prepended, and check foreign keys with
correlated subqueries instead of joins.
"""


def _lines(run_expr: str = "l.upload_id") -> str:
    """Non-blank lines of known entities; ``run`` is the run applying them."""
    return f"""
src AS (
  SELECT {run_expr} AS run, l.upload_id, l.line_no, u.entity, l.text
  FROM upload_lines l JOIN uploads u USING (upload_id)
  WHERE u.entity IN ('hired_employees', 'jobs', 'departments') AND l.text <> ''
)"""


# Lines of every upload, numbered among the non-blank lines of their upload.
CHUNK_RUN = (
    "l.upload_id || '-' || lpad(CAST((row_number() OVER (PARTITION BY l.upload_id ORDER BY l.line_no) - 1)"
    " // 1000 + 1 AS VARCHAR), 9, '0')"
)

_TYPED = r""",
split_lines AS (
  SELECT *,
    list_transform(
      regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,"]*)', 1),
      lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS f
  FROM src
),
typed AS (
  SELECT *, len(f) AS field_count,
    CASE WHEN entity = 'hired_employees' THEN 5 ELSE 2 END AS width,
    CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id_v,
    CASE WHEN entity = 'hired_employees' AND regexp_full_match(f[3],
           '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}([0-9]{2})?)')
         THEN try_strptime(replace(f[3], 'Z', '+00'), '%Y-%m-%dT%H:%M:%S%z') END AS ts_v,
    CASE WHEN entity = 'hired_employees' AND regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS dep_v,
    CASE WHEN entity = 'hired_employees' AND regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS job_v
  FROM split_lines
)"""

# Parent keys as stored: present for every run.
_STATIC_PARENTS = """,
dep_keys AS (SELECT DISTINCT id AS key, CAST(NULL AS VARCHAR) AS avail FROM departments WHERE id IS NOT NULL),
job_keys AS (SELECT DISTINCT id AS key, CAST(NULL AS VARCHAR) AS avail FROM jobs WHERE id IS NOT NULL)"""

# Parent keys as applied run by run: a key accepted by a dimension run is
# present for every later run.
_DIMENSION_LINES = """,
dim_ok AS (
  SELECT entity, id_v, run FROM typed
  WHERE entity IN ('departments', 'jobs') AND field_count = width AND NOT list_contains(f, '') AND id_v IS NOT NULL
)"""
_PARENTS_AS_OF_RUN = _DIMENSION_LINES + """,
dep_keys AS (
  SELECT key, CASE WHEN min(avail) = '' THEN NULL ELSE min(avail) END AS avail FROM (
    SELECT id AS key, '' AS avail FROM departments WHERE id IS NOT NULL
    UNION ALL SELECT id_v, run FROM dim_ok WHERE entity = 'departments') GROUP BY key
),
job_keys AS (
  SELECT key, CASE WHEN min(avail) = '' THEN NULL ELSE min(avail) END AS avail FROM (
    SELECT id AS key, '' AS avail FROM jobs WHERE id IS NOT NULL
    UNION ALL SELECT id_v, run FROM dim_ok WHERE entity = 'jobs') GROUP BY key
)"""

# Parent keys once every dimension upload is applied.
_PARENTS_AFTER_ALL = _DIMENSION_LINES + """,
dep_keys AS (
  SELECT id AS key, CAST(NULL AS VARCHAR) AS avail FROM departments WHERE id IS NOT NULL
  UNION SELECT id_v, NULL FROM dim_ok WHERE entity = 'departments'
),
job_keys AS (
  SELECT id AS key, CAST(NULL AS VARCHAR) AS avail FROM jobs WHERE id IS NOT NULL
  UNION SELECT id_v, NULL FROM dim_ok WHERE entity = 'jobs'
)"""

_OUTCOMES = """,
checked AS (
  SELECT t.*,
    (t.dep_v IS NULL OR NOT EXISTS (
      SELECT 1 FROM dep_keys d WHERE d.key = t.dep_v AND (d.avail IS NULL OR d.avail < t.run))) AS dep_bad,
    (t.job_v IS NULL OR NOT EXISTS (
      SELECT 1 FROM job_keys j WHERE j.key = t.job_v AND (j.avail IS NULL OR j.avail < t.run))) AS job_bad
  FROM typed t
),
classified AS (
  SELECT *,
    CASE
      WHEN field_count <> width THEN 'malformed'
      WHEN list_contains(f, '') THEN 'null_field'
      WHEN entity = 'hired_employees' AND ts_v IS NULL THEN 'bad_timestamp'
      WHEN id_v IS NULL THEN 'bad_type'
      WHEN entity = 'hired_employees' AND (dep_bad OR job_bad) THEN 'orphan'
      ELSE 'accepted' END AS outcome
  FROM checked
),
outcomes AS (
  SELECT *,
    CASE WHEN outcome = 'orphan' THEN concat_ws(',',
      CASE WHEN dep_bad THEN 'department_id' END,
      CASE WHEN job_bad THEN 'job_id' END) END AS failed_keys
  FROM classified
),
accepted AS (
  SELECT upload_id, line_no, run, id_v AS id, f[2] AS name,
         ts_v AS datetime, dep_v AS department_id, job_v AS job_id
  FROM outcomes WHERE entity = 'hired_employees' AND outcome = 'accepted'
),
accepted_dims AS (
  SELECT entity, upload_id, line_no, run, id_v AS id, f[2] AS label
  FROM outcomes WHERE entity IN ('departments', 'jobs') AND outcome = 'accepted'
),
newest AS (
  SELECT * FROM accepted
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY run DESC, line_no DESC) = 1
),
newest_dims AS (
  SELECT * FROM accepted_dims
  QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY run DESC, line_no DESC) = 1
)"""

# Every line classified against the dimension tables as stored.
CLASSIFIED_SQL = "WITH" + _lines() + _TYPED + _STATIC_PARENTS + _OUTCOMES
# Every line classified against the dimensions as they stood when its run
# (its upload) was applied.
CLASSIFIED_AS_OF_UPLOAD_SQL = "WITH" + _lines() + _TYPED + _PARENTS_AS_OF_RUN + _OUTCOMES
# Every line classified against the dimensions that all uploads leave.
CLASSIFIED_AFTER_DIMENSIONS_SQL = "WITH" + _lines() + _TYPED + _PARENTS_AFTER_ALL + _OUTCOMES
# As of its run, with one run per chunk of at most 1000 non-blank lines.
CLASSIFIED_AS_OF_CHUNK_SQL = "WITH" + _lines(CHUNK_RUN) + _TYPED + _PARENTS_AS_OF_RUN + _OUTCOMES

CLASSIFY_ROWS_SQL = CLASSIFIED_SQL + """
SELECT upload_id, line_no, entity, outcome, failed_keys FROM outcomes"""

HEADERLESS_CSV_SCAN_SQL = CLASSIFIED_SQL + """
SELECT upload_id, line_no, CAST(field_count AS INTEGER) AS field_count,
       f[1] AS id, f[2] AS name, f[3] AS datetime, f[4] AS department_id, f[5] AS job_id
FROM outcomes WHERE entity = 'hired_employees'"""

REJECT_REPORT_SQL = CLASSIFIED_SQL + """
SELECT upload_id, line_no, upload_id AS run, outcome AS reason, failed_keys, text
FROM outcomes WHERE entity = 'hired_employees' AND outcome <> 'accepted'"""

VALIDATION_SUMMARY_SQL = CLASSIFIED_SQL + """
SELECT u.upload_id AS run, u.entity,
  count(o.line_no) AS lines,
  count(o.line_no) FILTER (WHERE o.outcome = 'accepted') AS accepted,
  count(o.line_no) FILTER (WHERE o.outcome = 'malformed') AS malformed,
  count(o.line_no) FILTER (WHERE o.outcome = 'null_field') AS null_field,
  count(o.line_no) FILTER (WHERE o.outcome = 'bad_timestamp') AS bad_timestamp,
  count(o.line_no) FILTER (WHERE o.outcome = 'bad_type') AS bad_type,
  count(o.line_no) FILTER (WHERE o.outcome = 'orphan') AS orphan
FROM uploads u LEFT JOIN outcomes o ON o.upload_id = u.upload_id
WHERE u.entity IN ('hired_employees', 'jobs', 'departments')
GROUP BY u.upload_id, u.entity"""

NULL_ROW_IDS_SQL = CLASSIFIED_SQL + """
SELECT upload_id, line_no, upload_id AS run, CASE WHEN f[1] <> '' THEN f[1] END AS id
FROM outcomes WHERE entity = 'hired_employees' AND field_count = 5 AND list_contains(f, '')"""

_ORPHAN_ROWS = CLASSIFIED_SQL + """
SELECT upload_id AS run, id_v AS id, f[2] AS name, ts_v AS datetime, dep_v AS department_id, job_v AS job_id
FROM outcomes WHERE entity = 'hired_employees' AND outcome = 'orphan' AND """
ORPHAN_JOB_ROWS_SQL = _ORPHAN_ROWS + "job_bad"
ORPHAN_DEPARTMENT_ROWS_SQL = _ORPHAN_ROWS + "dep_bad"

DISTINCT_ORPHANS_SQL = CLASSIFIED_SQL + """
SELECT upload_id AS run, id_v AS id, f[2] AS name, ts_v AS datetime, dep_v AS department_id, job_v AS job_id,
  concat_ws(',', CASE WHEN bool_or(dep_bad) THEN 'department_id' END,
                 CASE WHEN bool_or(job_bad) THEN 'job_id' END) AS failed_keys
FROM outcomes WHERE entity = 'hired_employees' AND outcome = 'orphan'
GROUP BY ALL"""

ORPHAN_IDS_SQL = CLASSIFIED_SQL + """
SELECT DISTINCT upload_id AS run, id_v AS id, f[2], ts_v, dep_v, job_v
FROM outcomes WHERE entity = 'hired_employees' AND outcome = 'orphan'"""
ORPHAN_IDS_SQL = "SELECT run, id FROM (" + ORPHAN_IDS_SQL + ")"

PREVIEW_SQL = CLASSIFIED_SQL + """
SELECT run, id, name, datetime, department_id, job_id FROM accepted
ORDER BY id, upload_id, line_no LIMIT 10"""

LAST_WRITE_WINS_SQL = CLASSIFIED_SQL + """
SELECT id, name, datetime, department_id, job_id, run FROM newest"""

CONFLICTING_UPDATES_SQL = CLASSIFIED_SQL + """
SELECT id,
  count(DISTINCT (name, datetime, department_id, job_id)) AS versions,
  count(*) AS lines,
  count(DISTINCT upload_id) AS uploads,
  arg_max(upload_id, (upload_id, line_no)) AS winning_run
FROM accepted GROUP BY id
HAVING count(DISTINCT (name, datetime, department_id, job_id)) >= 2"""

REPEATED_LINES_SQL = """
SELECT u.entity, l.text, count(*) AS occurrences, count(DISTINCT l.upload_id) AS uploads,
       min(l.upload_id) AS first_upload, max(l.upload_id) AS last_upload
FROM upload_lines l JOIN uploads u USING (upload_id)
WHERE u.entity IN ('hired_employees', 'jobs', 'departments') AND l.text <> ''
GROUP BY u.entity, l.text HAVING count(*) >= 2"""

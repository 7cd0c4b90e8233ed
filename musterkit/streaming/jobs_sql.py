"""DuckDB reference queries for the streaming jobs' results after all input is processed."""

from musterkit.plans.ingest_sql import PARSED_LINES, RECORD_CHECK_COUNTS

_LINE_COUNTS = """
count(*) FILTER (status = 'record') AS n_records,
count(*) FILTER (status NOT IN ('record', 'skipped')) AS n_rejected"""

LOADED_FILES = f"""
SELECT file_name, {_LINE_COUNTS},
       count(DISTINCT passenger_id) FILTER (status = 'record') AS n_ids,
       count(*) FILTER (status = 'record' AND survived = 1) AS n_survived,
       max(fare) FILTER (status = 'record') AS max_fare
FROM ({PARSED_LINES}) WHERE status <> 'skipped' GROUP BY file_name
"""

DAILY_QUALITY = f"""
SELECT *, n_bad_names + n_missing_survived + n_missing_age = 0 AS passed
FROM (SELECT delivered_at::DATE AS delivery_day, {_LINE_COUNTS}, {RECORD_CHECK_COUNTS}
      FROM ({PARSED_LINES}) GROUP BY ALL)
"""

UNSEEN_CATEGORIES = "UNION ALL".join(f"""
SELECT '{name}' AS column_name, {name} AS category, count(*) AS n_rows
FROM new_passengers ANTI JOIN passengers USING ({name})
WHERE {name} IS NOT NULL GROUP BY {name}
""" for name in ("embarked", "sex"))

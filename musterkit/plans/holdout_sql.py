"""DuckDB reference query for the CSV export and reload check on the labelled dataset."""

from musterkit.functions.csv_fields import MISSING_TOKENS

RELOADED_VALUE_COUNTS = f"""
WITH cells AS (
    SELECT *, column_name IN ('full_name', 'sex', 'ticket', 'cabin', 'embarked') AS is_text
    FROM (SELECT COLUMNS(*)::VARCHAR FROM passengers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), fates AS (
    SELECT *, CASE
        WHEN cell IS NULL OR (NOT is_text AND cell IN ('nan', '-nan')) THEN 'missing'
        WHEN cell IN {MISSING_TOKENS} THEN 'lost'
        ELSE 'kept' END AS fate
    FROM cells
)
SELECT column_name, count(fate) AS n_loaded,
    count(*) FILTER (fate = 'kept') AS n_kept,
    count(*) FILTER (fate = 'missing') AS n_missing,
    count(*) FILTER (fate = 'lost') AS n_lost,
    count(*) FILTER (contains(cell, chr(10)) OR contains(cell, chr(13))) AS n_line_breaks
FROM (SELECT column_name FROM (DESCRIBE passengers)) LEFT JOIN fates USING (column_name)
GROUP BY column_name
"""

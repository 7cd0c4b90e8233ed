"""DuckDB reference queries for CSV ingestion. Lines are split first, then validated per field."""

from musterkit.functions.csv_fields import MISSING_TOKENS
from musterkit.sources.tables import MANIFEST, MANIFEST_HEADER

_FIELD = '("([^"]|"")*"|[^",][^,]*|)'
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TYPES = {field.name: field.dataType.simpleString() for field in MANIFEST.schema}


def _cast_sql(expr: str, dtype: str) -> str:
    if dtype == "string":
        return expr
    if dtype == "double":
        return (
            f"CASE WHEN regexp_full_match({expr}, '{_DECIMAL}') THEN {expr}::DOUBLE END"
        )
    return rf"""CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+(\.0+)?')
                     THEN try_cast(split_part({expr}, '.', 1) AS {dtype}) END"""


_VALUES = ", ".join(
    f"{_cast_sql(f'texts[{i}]', dtype)} AS {column}"
    for i, (column, dtype) in enumerate(_TYPES.items(), 1)
)
_BAD_NUMBER = " OR ".join(
    f"(texts[{i}] IS NOT NULL AND {column} IS NULL)"
    for i, column in enumerate(_TYPES, 1)
)

# Each line with its typed values and a status: 'skipped', 'record' or the rejection reason.
PARSED_LINES = f"""
WITH split AS (
    SELECT *, list_transform(regexp_extract_all(line_text || ',', '{_FIELD},', 1),
                             lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)) AS fields
    FROM manifest_lines
), texts AS (
    SELECT *, list_transform(fields, lambda f: if(f IN {MISSING_TOKENS}, NULL, f)) AS texts
    FROM split
), typed AS (
    SELECT *, {_VALUES} FROM texts
)
SELECT *, CASE WHEN line_text IN ('', '{MANIFEST_HEADER}') THEN 'skipped'
               WHEN NOT regexp_full_match(line_text, '{_FIELD}(,{_FIELD})*') THEN 'quoting'
               WHEN len(fields) <> 12 THEN 'field_count'
               WHEN {_BAD_NUMBER} THEN 'number'
               ELSE 'record' END AS status
FROM typed
"""

RECORD_CHECK_COUNTS = """
count(*) FILTER (status = 'record' AND len(string_split(full_name, ',')) <> 2) AS n_bad_names,
count(*) FILTER (status = 'record' AND survived IS NULL) AS n_missing_survived,
count(*) FILTER (status = 'record' AND age IS NULL) AS n_missing_age"""

CSV_RECORDS = f"""
SELECT file_name, line_no, {", ".join(_TYPES)} FROM ({PARSED_LINES}) WHERE status = 'record'
"""

REJECTED_LINES = f"""
SELECT file_name, line_no, line_text, status AS reason
FROM ({PARSED_LINES}) WHERE status NOT IN ('skipped', 'record')
"""

INFERRED_TYPES = f"""
SELECT file_name, header_name, count(*) AS n_fields, count(*) - count(text) AS n_missing,
       CASE WHEN count(*) = count(try_cast(text AS BIGINT))
                            FILTER (regexp_full_match(text, '[+-]?[0-9]+')) THEN 'bigint'
            WHEN count(text) = count(*) FILTER (regexp_full_match(text, '{_DECIMAL}')) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM (SELECT file_name, unnest({list(MANIFEST.header)}) AS header_name, unnest(texts) AS text
      FROM ({PARSED_LINES}) WHERE status IN ('record', 'number'))
GROUP BY file_name, header_name
"""

QUALITY_REPORT = f"""
SELECT *, n_violations = 0 AS passed
FROM (SELECT file_name, unnest(['two_pieces', 'not_missing', 'not_missing']) AS check_name,
             unnest(['full_name', 'survived', 'age']) AS column_name,
             unnest([n_bad_names, n_missing_survived, n_missing_age]) AS n_violations
      FROM (SELECT file_name, {RECORD_CHECK_COUNTS}
            FROM ({PARSED_LINES}) GROUP BY ROLLUP (file_name)))
"""

MERGED_PASSENGERS = f"""
WITH latest AS (
    SELECT {", ".join(_TYPES)}, file_name AS source_file
    FROM ({PARSED_LINES}) WHERE status = 'record' AND passenger_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY passenger_id
                               ORDER BY delivered_at DESC, file_name DESC, line_no DESC) = 1
)
SELECT * FROM latest
UNION ALL
SELECT *, NULL FROM passengers WHERE passenger_id NOT IN (SELECT passenger_id FROM latest)
"""

"""DuckDB reference queries for the profiling jobs."""

from musterkit.plans.selection_sql import ALL_PASSENGERS
from musterkit.plans.text_sql import TOKEN_COUNTS
from musterkit.sources.tables import NUMERIC_INPUTS, SCHEMAS


def format_percent_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a one-decimal percentage, rounded half to even using integer arithmetic."""
    floor_tenths = f"(1000 * {numerator} // {denominator})"
    tenths = f"({floor_tenths} + (2 * (1000 * {numerator} % {denominator}) + {floor_tenths} % 2 > {denominator})::INT)"
    return f"CASE WHEN {denominator} > 0 THEN ({tenths} // 10) || '.' || ({tenths} % 10) || '%' END"


def missing_counts_sql(table: str) -> str:
    """Build a query returning the row count and missing value count for each column of ``table``."""
    selects = []
    for column_no, field in enumerate(SCHEMAS[table], start=1):
        is_nan = f"isnan({field.name})" if field.name in NUMERIC_INPUTS else "false"
        selects.append(f"""
SELECT '{field.name}' AS column_name, {column_no} AS column_no,
       {field.dataType.typeName() != "string"} AS is_numeric, count(*) AS n_rows,
       count(*) FILTER ({field.name} IS NULL OR {is_nan}) AS n_missing
FROM {table}""")
    return "\nUNION ALL".join(selects)


SCHEMA_SUMMARY = f"""
SELECT column_name, column_no, is_numeric, n_rows, n_rows - n_missing AS n_present
FROM ({missing_counts_sql("passengers")})
"""

MISSING_VALUE_PROFILE = f"""
SELECT table_name, column_name, n_missing, n_missing / nullif(n_rows, 0) AS missing_share,
       {format_percent_sql("n_missing", "n_rows")} AS missing_text
FROM (SELECT 'passengers' AS table_name, * FROM ({missing_counts_sql("passengers")})
      UNION ALL
      SELECT 'new_passengers', * FROM ({missing_counts_sql("new_passengers")}))
"""

MISSING_VALUE_MASK = """
SELECT passenger_id, survived IS NULL AS survived_missing, pclass IS NULL AS pclass_missing,
       full_name IS NULL AS full_name_missing, sex IS NULL AS sex_missing,
       coalesce(isnan(age), true) AS age_missing, sibsp IS NULL AS sibsp_missing,
       parch IS NULL AS parch_missing, ticket IS NULL AS ticket_missing,
       coalesce(isnan(fare), true) AS fare_missing, cabin IS NULL AS cabin_missing,
       embarked IS NULL AS embarked_missing
FROM passengers
"""

DISTINCT_CATEGORIES = f"""
SELECT DISTINCT origin AS table_name, column_name, category
FROM ({ALL_PASSENGERS}) UNPIVOT (category FOR column_name IN (sex, embarked, cabin))
"""

CATEGORY_COUNTS = """
SELECT column_name, category, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS n_share
FROM (SELECT pclass::VARCHAR AS pclass, sex, embarked, ticket FROM passengers)
     UNPIVOT (category FOR column_name IN (pclass, sex, embarked, ticket))
GROUP BY column_name, category
"""

HISTOGRAMS = """
WITH numbers AS (
    SELECT column_name, x
    FROM (SELECT age, fare, sibsp::DOUBLE AS sibsp, parch::DOUBLE AS parch FROM passengers)
         UNPIVOT (x FOR column_name IN (age, fare, sibsp, parch))
    WHERE isfinite(x)
), ranges AS (
    SELECT column_name,
           CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS low,
           CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS high,
           unnest(range(15))::INT AS bin_no
    FROM numbers GROUP BY column_name
), bins AS (
    SELECT column_name, bin_no, low + bin_no * ((high - low) / 15) AS lower_edge,
           CASE WHEN bin_no = 14 THEN high ELSE low + (bin_no + 1) * ((high - low) / 15) END
             AS upper_edge
    FROM ranges
)
SELECT bins.column_name, bin_no, lower_edge, upper_edge, count(x) AS n
FROM bins LEFT JOIN numbers
  ON bins.column_name = numbers.column_name AND x >= lower_edge AND (x < upper_edge OR bin_no = 14)
GROUP BY ALL
"""

FEATURE_DISTRIBUTIONS = f"""
WITH stacked AS ({ALL_PASSENGERS}), edges AS (
    SELECT column_name, list(lower_edge) AS edges, min(lower_edge) AS low, max(upper_edge) AS high
    FROM ({HISTOGRAMS}) GROUP BY column_name
), numbers AS (
    SELECT * FROM stacked UNPIVOT INCLUDE NULLS (x FOR column_name IN (age, fare))
), bands AS (
    SELECT origin, column_name,
           CASE WHEN x IS NULL OR NOT isfinite(x) THEN NULL
                WHEN x < low THEN 'below' WHEN x > high THEN 'above'
                ELSE (len(list_filter(edges, lambda edge: edge <= x)) - 1)::VARCHAR END AS band
    FROM numbers JOIN edges USING (column_name)
    UNION ALL
    SELECT origin, column_name, band
    FROM stacked UNPIVOT INCLUDE NULLS (band FOR column_name IN (embarked, sex))
), counts AS (
    SELECT column_name, band, count(*) FILTER (origin = 'passengers') AS n_train,
           count(*) FILTER (origin = 'new_passengers') AS n_new
    FROM bands GROUP BY ALL
)
SELECT *, n_train / (SELECT count(*) FROM passengers) AS share_train,
       n_new / (SELECT nullif(count(*), 0) FROM new_passengers) AS share_new
FROM counts
"""

EXPLORATION_REPORT = f"""
SELECT 'missing' AS section, column_name AS item, n_missing AS n, NULL::DOUBLE AS figure
FROM ({missing_counts_sql("passengers")})
UNION ALL
SELECT section, pieces::VARCHAR, count(*), NULL
FROM ({TOKEN_COUNTS}) UNPIVOT (pieces FOR section IN (ticket_pieces, name_pieces))
GROUP BY section, pieces
UNION ALL
SELECT 'class_count', pclass::VARCHAR, count(*), NULL
FROM passengers WHERE pclass IS NOT NULL GROUP BY pclass
UNION ALL
SELECT 'class_survival', pclass::VARCHAR, count(survived), avg(survived)
FROM passengers WHERE pclass IS NOT NULL GROUP BY pclass
UNION ALL
SELECT 'age_bin', bin_no::VARCHAR, n, lower_edge FROM ({HISTOGRAMS}) WHERE column_name = 'age'
"""

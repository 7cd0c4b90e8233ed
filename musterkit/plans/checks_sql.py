"""DuckDB reference queries for the data quality checks."""

from musterkit.plans.profiling_sql import missing_counts_sql
from musterkit.plans.text_sql import MALFORMED_NAMES

CHECK_COUNTS = f"""
SELECT 'bad_names' AS statement_name, count(*) AS n FROM ({MALFORMED_NAMES})
UNION ALL SELECT 'missing_survived', count(*) FROM passengers WHERE survived IS NULL
UNION ALL SELECT 'missing_age', count(*) FROM passengers WHERE age IS NULL OR isnan(age)
"""

ALL_COLUMN_CHECKS = f"""
SELECT *, n_violations = 0 AS passed
FROM (SELECT 'two_pieces' AS check_name, 'full_name' AS column_name, count(*) AS n_violations
      FROM ({MALFORMED_NAMES})
      UNION ALL
      SELECT 'not_missing', column_name, n_missing FROM ({missing_counts_sql("passengers")}))
"""

CATEGORY_COVERAGE = "UNION ALL".join(
    f"""
SELECT '{name}' AS column_name, '{direction}' AS direction, count({name}) AS n_violations,
       count({name}) = 0 AS passed
FROM (SELECT {name} FROM {left_table} EXCEPT SELECT {name} FROM {right_table})
"""
    for name in ("embarked", "sex", "ticket")
    for direction, left_table, right_table in [
        ("train_only", "passengers", "new_passengers"),
        ("test_only", "new_passengers", "passengers"),
    ]
)

_NUMBER_PROBLEM = """
CASE WHEN {0} IS NULL OR NOT isfinite({0}) THEN 'missing'
     WHEN {0} < (SELECT min({0}) FROM passengers WHERE isfinite({0})) THEN 'below_range'
     WHEN {0} > (SELECT max({0}) FROM passengers WHERE isfinite({0})) THEN 'above_range'
END AS {0}"""

_CATEGORY_PROBLEM = """
CASE WHEN {0} IS NULL THEN 'missing'
     WHEN {0} NOT IN (SELECT {0} FROM passengers WHERE {0} IS NOT NULL)
     THEN 'unseen_category' END AS {0}"""

SCORING_INPUT_PROBLEMS = f"""
SELECT DISTINCT passenger_id, column_name, problem
FROM (SELECT passenger_id, {_NUMBER_PROBLEM.format("age")}, {_NUMBER_PROBLEM.format("fare")},
             {_CATEGORY_PROBLEM.format("embarked")}, {_CATEGORY_PROBLEM.format("sex")}
      FROM new_passengers) UNPIVOT (problem FOR column_name IN (age, fare, embarked, sex))
"""

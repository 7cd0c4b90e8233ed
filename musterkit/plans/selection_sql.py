"""DuckDB SQL reference queries for the selection jobs."""

FIRST_ROWS = "SELECT * FROM passengers ORDER BY passenger_id LIMIT 5"

MODEL_COLUMNS = (
    "SELECT passenger_id, survived, age, fare, embarked, sex FROM passengers"
)

FEATURES_WITHOUT_LABEL = "SELECT * EXCLUDE (survived) FROM passengers"

ROWS_MISSING_AGE_OR_LABEL = """
SELECT * FROM passengers WHERE survived IS NULL OR age IS NULL OR isnan(age)
"""

COMPLETE_MODEL_ROWS = """
SELECT * FROM passengers
WHERE survived IS NOT NULL AND NOT isnan(age) AND NOT isnan(fare)
  AND embarked IS NOT NULL AND sex IS NOT NULL
"""

TICKETS_ONLY_IN_LABELLED = """
SELECT ticket FROM passengers WHERE ticket IS NOT NULL
EXCEPT
SELECT ticket FROM new_passengers
"""

ALL_PASSENGERS = """
SELECT 'passengers' AS origin, * FROM passengers
UNION ALL BY NAME
SELECT 'new_passengers' AS origin, * FROM new_passengers
"""

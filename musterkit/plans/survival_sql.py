"""DuckDB SQL reference queries for the survival rate jobs."""

from musterkit.plans.profiling_sql import HISTOGRAMS
from musterkit.plans.text_sql import TITLE

_RATES = "count(*) AS n, count(survived) AS n_labelled, avg(survived) AS survival_rate"

SURVIVAL_BY_CLASS = f"""
SELECT pclass, {_RATES} FROM passengers WHERE pclass IS NOT NULL GROUP BY pclass
"""

SURVIVAL_BY_CABIN_FLAG = f"""
SELECT pclass, (cabin IS NOT NULL)::INT AS has_cabin, {_RATES}
FROM passengers WHERE pclass IS NOT NULL GROUP BY ALL
"""

SURVIVAL_BY_FAMILY_SIZE = f"""
SELECT sibsp::BIGINT + parch + 1 AS family_size, {_RATES}
FROM passengers WHERE sibsp IS NOT NULL AND parch IS NOT NULL GROUP BY ALL
"""

SURVIVAL_BY_AGE_BIN = f"""
SELECT sex, coalesce(bin_no, -1) AS bin_no, lower_edge, {_RATES}
FROM passengers
LEFT JOIN (SELECT * EXCLUDE (n) FROM ({HISTOGRAMS}) WHERE column_name = 'age')
  ON isfinite(age) AND age >= lower_edge AND (age < upper_edge OR bin_no = 14)
WHERE sex IS NOT NULL GROUP BY ALL
"""

SURVIVAL_BY_TITLE = f"""
SELECT title, {_RATES}, median(age) FILTER (isfinite(age)) AS median_age
FROM (SELECT *, {TITLE} AS title FROM passengers)
WHERE title IS NOT NULL GROUP BY title
"""

SURVIVAL_SUBTOTALS = f"""
SELECT ['pclass,sex,embarked', 'pclass,sex', 'pclass,embarked', 'pclass', 'sex,embarked', 'sex',
        'embarked', 'all'][grouping(pclass, sex, embarked) + 1] AS grouped_by,
       pclass, sex, embarked, {_RATES}
FROM passengers GROUP BY CUBE (pclass, sex, embarked)
"""

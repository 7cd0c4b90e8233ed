"""DuckDB reference queries for the baselines and exact decision tree splits."""

from musterkit.plans.profiling_sql import format_percent_sql

_PREDICTIONS = """
SELECT survived AS actual, coalesce(sex = 'female', false)::INT AS predicted
FROM passengers WHERE survived IS NOT NULL
"""

BASELINE_ACCURACY = f"""
WITH scored AS ({_PREDICTIONS}), counts AS (
    SELECT 'female_survives' AS baseline, count(*) AS n,
           count(*) FILTER (actual = predicted) AS n_correct
    FROM scored
    UNION ALL
    SELECT 'commonest_label', count(*), count(*) FILTER (actual = (SELECT mode(actual) FROM scored))
    FROM scored
)
SELECT *, n_correct / nullif(n, 0) AS accuracy, {format_percent_sql("n_correct", "n")} AS accuracy_text
FROM counts
"""

BASELINE_CONFUSION = f"""
WITH scored AS ({_PREDICTIONS}), labels AS (
    SELECT list(DISTINCT label) AS labels
    FROM (SELECT unnest([actual, predicted]) AS label FROM scored)
)
SELECT actual, predicted, count(scored.actual) AS n
FROM (SELECT actual, unnest(labels) AS predicted
      FROM (SELECT labels, unnest(labels) AS actual FROM labels))
LEFT JOIN scored USING (actual, predicted)
GROUP BY ALL
"""


def _candidate_splits_sql(table: str, numeric_columns: tuple[str, ...]) -> str:
    """Build a query for all candidate splits of each node in ``table``.

    The cost uses a single division so that floating-point rounding preserves ties.
    """
    feature_structs = [
        f"('{column}', {column}::DOUBLE, NULL::VARCHAR)" for column in numeric_columns
    ]
    feature_structs += [
        f"('{column}', NULL::DOUBLE, {column})" for column in ("embarked", "sex")
    ]
    return f"""
WITH counts AS (
    SELECT node_id, cell[1] AS column_name, cell[2] AS x, cell[3] AS category,
           count(*) AS n, sum(survived) AS k
    FROM (SELECT node_id, survived, unnest([{", ".join(feature_structs)}]) AS cell FROM {table})
    WHERE isfinite(cell[2]) OR cell[3] IS NOT NULL
    GROUP BY ALL
), sides AS (
    SELECT node_id, column_name, category, (x + lead(x) OVER ascending) / 2 AS threshold,
           if(category IS NULL, sum(n) OVER ascending, n) AS n_left,
           if(category IS NULL, sum(k) OVER ascending, k) AS k_left,
           sum(n) OVER whole - n_left AS n_right, sum(k) OVER whole - k_left AS k_right
    FROM counts
    WINDOW whole AS (PARTITION BY node_id, column_name),
           ascending AS (PARTITION BY node_id, column_name ORDER BY x)
)
SELECT *, (k_left * (n_left - k_left) * n_right + k_right * (n_right - k_right) * n_left)
          / (n_left * n_right) AS cost
FROM sides WHERE n_right > 0
"""


BEST_SPLITS = f"""
WITH labelled AS (SELECT 1 AS node_id, * FROM passengers WHERE survived IN (0, 1))
SELECT column_name, threshold, category, n_left::BIGINT AS n_left, n_right::BIGINT AS n_right,
       2 * cost / (n_left + n_right) AS impurity
FROM ({_candidate_splits_sql("labelled", ("age", "fare", "pclass", "sibsp", "parch"))})
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY cost, threshold, category) = 1
"""

_LEVELS = ", ".join(f"""
splits_{depth} AS MATERIALIZED (
    SELECT node_id, column_name AS feature, threshold, category
    FROM ({_candidate_splits_sql(f"level_{depth}", ("age", "fare"))})
    WHERE k_left + k_right NOT IN (0, n_left + n_right)
    QUALIFY row_number() OVER (
        PARTITION BY node_id
        ORDER BY cost, list_position(['age', 'fare', 'embarked', 'sex'], column_name),
                 threshold, category) = 1
), level_{depth + 1} AS MATERIALIZED (
    SELECT 2 * node_id + (CASE feature WHEN 'age' THEN age > threshold
                                       WHEN 'fare' THEN fare > threshold
                                       WHEN 'embarked' THEN embarked <> category
                                       ELSE sex <> category END)::INT AS node_id,
           survived, age, fare, embarked, sex
    FROM level_{depth} JOIN splits_{depth} USING (node_id)
)""" for depth in range(4))

DECISION_TREE = f"""
WITH labelled AS (SELECT * FROM passengers WHERE survived IN (0, 1)), level_0 AS MATERIALIZED (
    SELECT 1 AS node_id, survived,
           if(isfinite(age), age, (SELECT median(age) FROM labelled WHERE isfinite(age))) AS age,
           if(isfinite(fare), fare, (SELECT median(fare) FROM labelled WHERE isfinite(fare)))
             AS fare,
           coalesce(embarked, (SELECT embarked FROM labelled WHERE embarked IS NOT NULL
                               GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS embarked,
           coalesce(sex, (SELECT sex FROM labelled WHERE sex IS NOT NULL
                          GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS sex
    FROM labelled
), {_LEVELS}
SELECT node_id, feature, threshold, category, count(*) AS n, sum(survived)::BIGINT AS n_survived
FROM ({" UNION ALL ".join(f"FROM level_{depth}" for depth in range(5))})
LEFT JOIN ({" UNION ALL ".join(f"FROM splits_{depth}" for depth in range(4))}) USING (node_id)
GROUP BY ALL
"""

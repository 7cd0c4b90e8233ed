"""DuckDB reference queries for the feature engineering jobs."""

from musterkit.plans.selection_sql import ALL_PASSENGERS
from musterkit.plans.text_sql import TITLE


def _statistic_sql(statistic: str, column: str) -> str:
    return f"(SELECT {statistic}({column}) FROM passengers WHERE isfinite({column}))"


def _mode_sql(column: str) -> str:
    return f"""(SELECT {column} FROM passengers WHERE {column} IS NOT NULL
                GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"""


def _categories_sql(column: str) -> str:
    return f"(SELECT list_sort(list(DISTINCT {column})) FROM passengers WHERE {column} IS NOT NULL)"


def _filled(statistic: str, column: str) -> str:
    return f"if(isfinite({column}), {column}, {_statistic_sql(statistic, column)})"


def _min_max_scale_sql(value_expr: str, column: str) -> str:
    min_expr = _statistic_sql("min", column)
    max_expr = _statistic_sql("max", column)
    return (
        f"({value_expr} - {min_expr}) / coalesce(nullif({max_expr} - {min_expr}, 0), 1)"
    )


def _impute_numeric_sql(statistic: str) -> str:
    return f"""
SELECT passenger_id, {_filled(statistic, "age")} AS age, {_filled(statistic, "fare")} AS fare,
       isfinite(p.age) IS NOT TRUE AS age_imputed, isfinite(p.fare) IS NOT TRUE AS fare_imputed
FROM new_passengers p
"""


MEDIAN_IMPUTED = _impute_numeric_sql("median")

MEAN_IMPUTED = _impute_numeric_sql("avg")

MODE_IMPUTED = f"""
SELECT passenger_id, coalesce(embarked, {_mode_sql("embarked")}) AS embarked,
       coalesce(sex, {_mode_sql("sex")}) AS sex,
       p.embarked IS NULL AS embarked_imputed, p.sex IS NULL AS sex_imputed
FROM new_passengers p
"""

AGE_BY_TITLE_AND_CLASS = f"""
SELECT passenger_id, title,
       coalesce(given, group_median, {_statistic_sql("median", "age")}) AS age,
       CASE WHEN given IS NOT NULL THEN 'given'
            WHEN group_median IS NOT NULL THEN 'group' ELSE 'overall' END AS age_source
FROM (SELECT *, CASE WHEN title IS NOT NULL AND pclass IS NOT NULL
                     THEN median(given) OVER (PARTITION BY title, pclass) END AS group_median
      FROM (SELECT passenger_id, pclass, {TITLE} AS title, if(isfinite(age), age, NULL) AS given
            FROM passengers))
"""

MINMAX_SCALED = f"""
SELECT passenger_id, {_min_max_scale_sql("if(isfinite(age), age, NULL)", "age")} AS age_scaled,
       {_min_max_scale_sql("if(isfinite(fare), fare, NULL)", "fare")} AS fare_scaled
FROM new_passengers
"""

ONE_HOT_INDICATORS = "UNION ALL".join(f"""
SELECT passenger_id, '{column}' AS column_name, category, slot,
       CASE WHEN list_contains(known, value) THEN (category = value)::INT END AS indicator
FROM (SELECT *, unnest(known) AS category, generate_subscripts(known, 1)::INT - 1 AS slot
      FROM (SELECT passenger_id, coalesce({column}, {_mode_sql(column)}) AS value,
                   {_categories_sql(column)} AS known
            FROM new_passengers))
""" for column in ("embarked", "sex"))

_NUMERIC_SLOTS = [f"""
SELECT '{column}' AS column_name, NULL::VARCHAR AS category, NULL::BOOLEAN AS is_fill,
       median({column}) AS fill_value, min({column}) AS min_value, max({column}) AS max_value
FROM passengers WHERE isfinite({column})
""" for column in ("age", "fare")]
_CATEGORICAL_SLOTS = [f"""
SELECT DISTINCT '{column}', {column}, {column} = {_mode_sql(column)}, NULL, NULL, NULL
FROM passengers WHERE {column} IS NOT NULL
""" for column in ("embarked", "sex")]

PREPROCESSOR_SLOTS = f"""
SELECT row_number() OVER (ORDER BY list_position(['age', 'fare', 'embarked', 'sex'], column_name),
                                   category)::INT - 1 AS slot, *
FROM ({"UNION ALL".join(_NUMERIC_SLOTS + _CATEGORICAL_SLOTS)})
"""

FEATURE_MATRIX = f"""
SELECT origin, passenger_id, survived,
       CASE WHEN list_contains(ports, port) AND list_contains(sexes, gender)
            THEN numbers || list_transform(ports, lambda c: (c = port)::DOUBLE)
                         || list_transform(sexes, lambda c: (c = gender)::DOUBLE) END AS features
FROM (SELECT *, [{_min_max_scale_sql(_filled("median", "age"), "age")},
                 {_min_max_scale_sql(_filled("median", "fare"), "fare")}] AS numbers,
             coalesce(embarked, {_mode_sql("embarked")}) AS port, {_categories_sql("embarked")} AS ports,
             coalesce(sex, {_mode_sql("sex")}) AS gender, {_categories_sql("sex")} AS sexes
      FROM ({ALL_PASSENGERS}))
"""

ENGINEERED_FEATURES = f"""
SELECT origin, passenger_id, survived, sex, {_filled("avg", "age")} AS age,
       {_filled("avg", "fare")} AS fare, coalesce(embarked, {_mode_sql("embarked")}) AS embarked,
       (cabin IS NOT NULL)::INT AS has_cabin, {TITLE} AS title
FROM ({ALL_PASSENGERS})
"""

TICKET_GROUP_FEATURES = f"""
SELECT passenger_id, coalesce(size, 1) AS group_size,
       if(isfinite(fare), fare, NULL) / coalesce(size, 1) AS fare_per_person,
       CASE WHEN ticket IS NOT NULL
            THEN avg(survived) OVER (PARTITION BY ticket ROWS BETWEEN UNBOUNDED PRECEDING
                                     AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) END
         AS others_survival_rate
FROM passengers
LEFT JOIN (SELECT ticket, count(DISTINCT passenger_id) AS size
           FROM ({ALL_PASSENGERS}) GROUP BY ticket) USING (ticket)
"""

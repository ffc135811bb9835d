"""DuckDB reference queries for the cleaning jobs."""

from tablewright.plans.employees_sql import (
    CLEANED_RECORDS,
    FIELDS,
    NUMBERS,
    render_each,
    fences,
    histogram,
    rounded,
    scaled,
    union_each,
)

_WITH = f"WITH {CLEANED_RECORDS}, rescaled AS (SELECT {scaled()} FROM cleaned)"

CLEAN_EMPLOYEES = f"{_WITH} SELECT * FROM cleaned"

CITY_SALARY_SUMMARY = f"""
    {_WITH}
    SELECT city, count(*) AS record_count, avg(monthly_salary) AS mean_salary,
        count(*) FILTER (attrition = 'Yes') AS leavers
    FROM cleaned GROUP BY city
"""

_NULL_CELLS = render_each("count(*) - count(@)", FIELDS, " + ")
_MISSING_BY_COLUMN = union_each(
    "SELECT '@', (SELECT count(*) - count(@) FROM kept), (SELECT count(*) - count(@) FROM filled)",
    (*NUMBERS[:3], "department"),
)
MISSING_AUDIT = f"""
    {_WITH}
    SELECT 'total' AS column_name, (SELECT {_NULL_CELLS} FROM kept) AS missing_before,
        (SELECT {_NULL_CELLS} FROM filled) AS missing_after
    UNION ALL {_MISSING_BY_COLUMN}
"""

IQR_FENCES = _WITH + union_each(
    f"""
    SELECT '@' AS column_name, *,
        (SELECT count(*) FROM filled WHERE @ < lower_bound) AS below_count,
        (SELECT count(*) FROM filled WHERE @ > upper_bound) AS above_count
    FROM {fences("filled", "@")}
    """,
    NUMBERS[:3],
)


def _box_stats_sql(stage: str, table: str) -> str:
    within_fences = "monthly_salary BETWEEN lower_bound AND upper_bound"
    return f"""
        SELECT '{stage}' AS stage, (SELECT count(monthly_salary) FROM {table}) AS value_count,
            q1, (SELECT median(monthly_salary) FROM {table}) AS q2, q3,
            (SELECT min(monthly_salary) FROM {table} WHERE {within_fences}) AS whisker_low,
            (SELECT max(monthly_salary) FROM {table} WHERE {within_fences}) AS whisker_high,
            (SELECT count(*) FROM {table} WHERE NOT {within_fences}) AS outlier_count
        FROM {fences(table, "monthly_salary")}
    """


SALARY_BOX_STATS = f"{_WITH} {_box_stats_sql('raw', 'raw')} UNION ALL {_box_stats_sql('capped', 'cleaned')}"

DESCRIBE_NUMERIC = _WITH + union_each(
    """
    SELECT '@' AS feature, count(@) AS value_count, avg(@) AS mean_value,
        stddev_samp(@) AS std_value, min(@)::DOUBLE AS min_value, quantile_cont(@, 0.25) AS q1,
        quantile_cont(@, 0.5) AS q2, quantile_cont(@, 0.75) AS q3, max(@)::DOUBLE AS max_value
    FROM cleaned
    """,
    NUMBERS,
)

_PAIRS = " UNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, corr({a}, {b}) AS r FROM cleaned"
    for a in NUMBERS
    for b in NUMBERS
)
CORRELATION_MATRIX = f"""
    {_WITH}
    SELECT feature_a, feature_b, {rounded("IF(isnan(r), NULL, r)", 2)} AS correlation
    FROM ({_PAIRS})
"""


def _range_and_mean_sql(table: str, suffix: str) -> str:
    return f"""(
        SELECT {rounded("min(@)", 2)} AS min_{suffix}, {rounded("max(@)", 2)} AS max_{suffix},
            {rounded("avg(@)", 2)} AS mean_{suffix}
        FROM {table}
    )"""


SCALE_AUDIT = _WITH + union_each(
    f"""
    SELECT '@' AS feature, * FROM {_range_and_mean_sql("cleaned", "before")}
    POSITIONAL JOIN {_range_and_mean_sql("rescaled", "after")}
    """,
    NUMBERS,
)

SCALED_SALARY_HISTOGRAM = f"""
    {_WITH} SELECT * FROM {histogram("SELECT monthly_salary AS value FROM rescaled")}
"""

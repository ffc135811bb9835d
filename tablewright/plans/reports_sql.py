"""DuckDB SQL equivalents of the preparation reports."""

from tablewright.plans.employees_sql import (
    CLEANED_RECORDS,
    FIELDS,
    render_each,
    rounded,
)
from tablewright.plans.preparing_sql import PREPARE_SCALED, STAGE_SHAPES

_NULL_CELLS = render_each("count(*) - count(@)", FIELDS, " + ")

PREPARATION_REPORT = f"""
    WITH {CLEANED_RECORDS}
    SELECT
        (SELECT count(*) FROM raw) AS raw_rows,
        (SELECT count(*) FROM raw) - (SELECT count(*) FROM kept) AS dup_count,
        (SELECT count(*) FROM kept) AS rows_after_dedup,
        (SELECT count(DISTINCT city) FROM kept) AS cities_before,
        (SELECT count(DISTINCT city) FROM cleaned) AS cities_after,
        (SELECT {rounded("median(age)", 2)} FROM kept) AS age_median,
        (SELECT {rounded("median(years_experience)", 2)} FROM kept) AS experience_median,
        (SELECT {rounded("median(monthly_salary)", 2)} FROM kept) AS salary_median,
        (
            SELECT department FROM kept
            GROUP BY department ORDER BY count(department) DESC, department LIMIT 1
        ) AS department_mode,
        (SELECT {_NULL_CELLS} FROM kept) AS missing_before_total,
        (SELECT {_NULL_CELLS} FROM filled) AS missing_after_total,
        {render_each(rounded("@", 2) + " AS @", ["q1", "q3", "iqr", "lower_bound", "upper_bound"])},
        (
            SELECT count(*) FROM filled
            WHERE monthly_salary NOT BETWEEN fences.lower_bound AND fences.upper_bound
        ) AS n_outliers,
        (SELECT 6 + count(DISTINCT department) + count(DISTINCT city) FROM cleaned) AS final_cols
    FROM fences
"""

PREPARE_AND_REPORT = f"""
    WITH cells AS (
        SELECT unnest(row) AS value, generate_subscripts(row, 1) AS column_no FROM (
            SELECT list_concat(
                [age, gender, years_experience, monthly_salary, performance_score, attrition],
                dept_flags, city_flags
            ) AS row FROM ({PREPARE_SCALED})
        )
    )
    SELECT column_no::INT AS column_no, column_name, count(value) AS value_count,
        min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
        stddev_samp(value) AS std_value,
        raw_rows, rows_after_dedup, missing_before_total, n_outliers
    FROM ({STAGE_SHAPES}) LEFT JOIN cells USING (column_no), ({PREPARATION_REPORT})
    WHERE stage = 'encoded' GROUP BY ALL
"""

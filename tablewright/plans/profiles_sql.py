"""DuckDB SQL equivalents of the profiling jobs."""

from tablewright.plans.employees_sql import (
    FIELD_LIST,
    FIELDS,
    NUMBERS,
    RECORDS,
    fences,
    histogram,
    ratio,
    normalize_text,
    union_each,
)

PROFILE_COLUMNS = union_each(
    f"""
    SELECT '@' AS column_name, list_position({list(FIELDS)}, '@') AS column_no,
        count(*) AS row_count, count(*) - count(@) AS missing_count,
        count(DISTINCT @) AS distinct_count
    FROM {RECORDS}
    """,
    FIELDS,
)

RANK_MISSING_COLUMNS = f"""
    SELECT column_name, missing_count,
        row_number() OVER (ORDER BY missing_count DESC, column_name)::INT AS missing_rank
    FROM ({PROFILE_COLUMNS}) WHERE missing_count > 0
"""

DUPLICATE_GROUPS = f"""
    SELECT min(row_id) AS first_row_id, employee_id, count(*) - 1 AS surplus_copies
    FROM {RECORDS} GROUP BY {FIELD_LIST} HAVING count(*) > 1
"""

CITY_SPELLINGS = f"""
    SELECT *, row_number() OVER (ORDER BY raw_city) AS raw_rank,
        dense_rank() OVER (ORDER BY clean_city) AS clean_rank
    FROM (
        SELECT city AS raw_city, {normalize_text("city")} AS clean_city, count(*) AS row_count
        FROM employee_records GROUP BY city
    )
"""

_VALUE_COUNTS = union_each(
    """
    SELECT '@' AS column_name, @ AS category, count(*) AS row_count
    FROM employee_records WHERE @ IS NOT NULL GROUP BY @
    """,
    ("gender", "department", "city", "attrition"),
)

CATEGORY_COUNTS = f"""
    SELECT *,
        row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, category) AS count_rank
    FROM ({_VALUE_COUNTS})
"""

LABEL_MAPPINGS = f"""
    SELECT column_name, category,
        row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS code
    FROM ({_VALUE_COUNTS}) WHERE column_name IN ('gender', 'attrition')
"""

CLASS_BALANCE = f"""
    SELECT attrition, employees, {ratio("100 * employees", "total", 1)} AS share_pct,
        {ratio("100 * largest", "total", 1)} AS baseline_accuracy
    FROM (
        SELECT attrition, count(*) AS employees, sum(count(*)) OVER () AS total,
            max(count(*)) OVER () AS largest
        FROM (SELECT DISTINCT * FROM employee_outcomes) GROUP BY attrition
    )
"""

_PERCENTILES = """
    SELECT '@' AS column_name, unnest([1, 5, 25, 50, 75, 95, 99]) AS pct,
        unnest(quantile_cont(@::DOUBLE, [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]))
            AS quantile_value
"""
NUMERIC_QUANTILES = union_each(f"{_PERCENTILES} FROM {RECORDS}", NUMBERS)

AGE_HISTOGRAM = histogram(f"SELECT age AS value FROM {RECORDS}")

AGE_DENSITY = f"""
    WITH ages AS (SELECT age FROM {RECORDS} WHERE age IS NOT NULL),
    spread AS (
        SELECT count(*) AS n, min(age) AS low, max(age) AS high,
            stddev_samp(age) * pow(count(*), -0.2) AS h, unnest(range(200)) AS place
        FROM ages HAVING min(age) < max(age)
    ),
    grid AS (SELECT *, low + (high - low) * place / 199 AS x FROM spread),
    curve AS (
        SELECT *, (SELECT avg(exp(-pow((x - age) / h, 2) / 2)) FROM ages)
            / (h * sqrt(2 * pi())) AS y
        FROM grid
    )
    SELECT (place + 1)::INT AS point_no, x, y AS density, y * n * (high - low) / 15 AS scaled_count
    FROM curve
"""

SALARY_OUTLIER_ROWS = f"""
    SELECT row_id, employee_id, monthly_salary,
        IF(monthly_salary < lower_bound, 'low', 'high') AS side,
        IF(monthly_salary < lower_bound, lower_bound, upper_bound) AS fence
    FROM {RECORDS} JOIN {fences(RECORDS, "monthly_salary")}
        ON monthly_salary NOT BETWEEN lower_bound AND upper_bound
"""

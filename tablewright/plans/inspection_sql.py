"""DuckDB SQL equivalents of the inspection jobs."""

from tablewright.plans.employees_sql import (
    FIELD_LIST,
    FIELDS,
    NUMBERS,
    RECORDS,
    render_each,
    is_lower,
    nan_to_null,
)

ROWS_WITH_ISSUES = f"""
    SELECT row_id, employee_id, city, age IS NULL AS age_missing,
        {is_lower("city")} AS city_lowercase
    FROM {RECORDS} WHERE age_missing OR city_lowercase
"""

_DOUBLES_AS_TEXT = render_each(
    "IF(@ > 1000, format('{:,.2f}', @), printf('%g', @)) AS @", NUMBERS[:3]
)
FORMAT_REPORT_CELLS = f"""
    SELECT row_id, {render_each("coalesce(@::VARCHAR, 'Missing') AS @", FIELDS)}
    FROM (SELECT * REPLACE ({_DOUBLES_AS_TEXT}) FROM {RECORDS})
"""

ISSUE_SAMPLE = f"""
    WITH issues AS ({ROWS_WITH_ISSUES}),
    listed (row_id, place) AS (
        (SELECT row_id, 1 FROM issues WHERE age_missing ORDER BY row_id LIMIT 2)
        UNION ALL (SELECT row_id, 2 FROM issues WHERE city_lowercase ORDER BY row_id LIMIT 2)
        UNION ALL (SELECT row_id, 3 FROM employee_records ORDER BY row_id LIMIT 2)
    )
    SELECT row_number() OVER (ORDER BY place, row_id)::INT AS sample_no,
        employee_id, age, department, city, monthly_salary, attrition
    FROM (SELECT row_id, min(place) AS place FROM listed GROUP BY row_id)
    JOIN ({FORMAT_REPORT_CELLS}) USING (row_id)
"""

FETCH_ROWS_BY_KEY = f"""
    SELECT request_id, row_number() OVER (ORDER BY request_id) AS request_no, row_id,
        employee_id IS NOT NULL AS is_found, {FIELD_LIST}
    FROM row_requests LEFT JOIN {RECORDS} USING (row_id)
"""

APPEND_FEED_ROWS = f"""
    SELECT row_id, 'records' AS origin, {FIELD_LIST} FROM {RECORDS}
    UNION ALL
    SELECT (SELECT coalesce(max(row_id), 0) FROM employee_records)
        + row_number() OVER (ORDER BY message_id), 'feed', {FIELD_LIST}
    FROM {nan_to_null("employee_feed")}
"""

LOOKUP_DEPARTMENT_OFFSETS = """
    SELECT row_id, department, salary_offset,
        CASE WHEN salary_offset IS NOT NULL THEN 'matched'
            WHEN department IS NOT NULL THEN 'unknown' ELSE 'missing'
        END AS lookup_status
    FROM employee_records LEFT JOIN department_offsets USING (department)
"""

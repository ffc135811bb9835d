"""DuckDB SQL equivalents of the CSV jobs."""

from tablewright.plans.employees_sql import FIELD_LIST, FIELDS, RECORDS, render_each

_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_LINE = ",".join([_FIELD] * len(FIELDS))
_CELL = """nullif(IF(parts.@ LIKE '"%', replace(parts.@[2:-2], '""', '"'), parts.@), '') AS @"""
_REQUIRED = ("employee_id", "gender", "city", "performance_score", "attrition")
_BAD_INTEGER = """
    WHEN NOT regexp_full_match(@, '[+-]?[0-9]+') OR try_cast(@ AS BIGINT) IS NULL THEN '@'
"""
_BAD_DECIMAL = r"""
    WHEN @ IS NOT NULL AND NOT coalesce(
        regexp_full_match(@, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(@ AS DOUBLE)), false
    ) THEN '@'
"""

CHECKED_LINES = f"""(
    SELECT *,
        CASE {render_each("WHEN @ IS NULL THEN '@'", _REQUIRED, " ")} END AS first_missing,
        CASE {render_each(_BAD_INTEGER, ["employee_id"])}
            {render_each(_BAD_DECIMAL, ["age", "years_experience", "monthly_salary"], " ")}
            {render_each(_BAD_INTEGER, ["performance_score"])}
        END AS first_bad,
        CASE WHEN NOT well_shaped THEN 'bad_shape'
            WHEN first_missing IS NOT NULL THEN 'missing_required'
            WHEN first_bad IS NOT NULL THEN 'bad_number'
        END AS reason
    FROM (
        SELECT line_id, file_name, line_no, well_shaped, {render_each(_CELL, FIELDS)}
        FROM (
            SELECT *, regexp_full_match(line_text, '{_LINE}') AS well_shaped,
                regexp_extract(line_text, '^{_LINE}$', {list(FIELDS)}) AS parts
            FROM employee_csv_lines
        )
    )
)"""

LOAD_EMPLOYEE_CSV = f"""
    SELECT * REPLACE (
        {render_each("try_cast(@ AS BIGINT) AS @", ["employee_id", "performance_score"])},
        {render_each("try_cast(@ AS DOUBLE) AS @", ["age", "years_experience", "monthly_salary"])}
    )
    FROM (
        SELECT line_id, file_name, {FIELD_LIST} FROM {CHECKED_LINES}
        WHERE line_no <> 1 AND reason IS NULL
    )
"""

CSV_REJECTED_LINES = f"""
    SELECT line_id, file_name, line_no, reason,
        IF(well_shaped, coalesce(first_missing, first_bad), NULL) AS column_name
    FROM {CHECKED_LINES} WHERE line_no <> 1 AND reason IS NOT NULL
"""

EXPORT_EMPLOYEE_CSV = f"""
    SELECT * EXCLUDE (row_id)
        REPLACE ({render_each("nullif(@, '') AS @", ["gender", "department", "city", "attrition"])})
    FROM {RECORDS}
"""

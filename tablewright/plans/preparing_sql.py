"""DuckDB SQL equivalents of the preprocessing jobs."""

from tablewright.plans.employees_sql import (
    CLEANED_OUTCOMES,
    CLEANED_RECORDS,
    FIELD_LIST,
    FIELDS,
    NUMBERS,
    capped,
    categories,
    cleaning_ctes,
    render_each,
    encoded,
    filled,
    rounded,
    scaled,
    union_each,
    nan_to_null,
)
from tablewright.plans.exports_sql import LOAD_EMPLOYEE_CSV

_LABELS = ("gender", "attrition")
_ENCODED_AND_SCALED = f"""
    SELECT * EXCLUDE (employee_id) REPLACE ({scaled()})
    FROM {encoded("cleaned", _LABELS, drop_first=False)}
"""

PREPARE_SCALED = f"WITH {CLEANED_RECORDS} {_ENCODED_AND_SCALED}"

_CLEANED_LINES = cleaning_ctes(
    f"({LOAD_EMPLOYEE_CSV})",
    f"SELECT min(line_id) AS line_id, {FIELD_LIST} FROM raw GROUP BY ALL",
)
PREPARE_FROM_CSV = f"WITH {_CLEANED_LINES} {_ENCODED_AND_SCALED}"

PREPARE_MODEL_READY = f"""
    WITH {CLEANED_OUTCOMES} SELECT * FROM {encoded("cleaned", _LABELS, drop_first=True)}
"""

PREVIEW_PREPARED = f"""
    SELECT row_id, {render_each(rounded("@", 3) + " AS @", NUMBERS)}, gender, attrition
    FROM ({PREPARE_SCALED}) ORDER BY row_id LIMIT 5
"""

STAGE_SHAPES = f"""
    WITH {CLEANED_RECORDS},
    vocabulary AS (
        SELECT {categories("department")} AS departments, {categories("city")} AS cities
    ),
    stages (stage, names, row_count) AS (
        SELECT 'raw', {list(FIELDS)}, count(*) FROM raw
        UNION ALL SELECT 'deduplicated', {list(FIELDS)}, count(*) FROM kept
        UNION ALL SELECT 'selected', {list(FIELDS[1:])}, count(*) FROM kept
        UNION ALL SELECT 'encoded',
            list_concat(
                {[name for name in FIELDS[1:] if name not in ("department", "city")]},
                ['Dept_' || item FOR item IN departments],
                ['City_' || item FOR item IN cities]
            ),
            (SELECT count(*) FROM kept)
        FROM vocabulary
    )
    SELECT stage, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name,
        row_count
    FROM stages
"""

_RANGES = union_each(
    """
    SELECT '@', 'min', 0, min(@), NULL FROM cleaned
    UNION ALL SELECT '@', 'max', 0, max(@), NULL FROM cleaned
    """,
    NUMBERS,
)
_CATEGORIES = union_each(
    """
    SELECT '@', 'category', row_number() OVER (ORDER BY @)::INT - 1, NULL, @
    FROM cleaned WHERE @ IS NOT NULL GROUP BY @
    """,
    ("gender", "department", "city", "attrition"),
)
FIT_PREPARATION_STATE = f"""
    WITH {CLEANED_OUTCOMES}
    SELECT 'department' AS column_name, 'mode' AS statistic, 0 AS item_no,
        NULL::DOUBLE AS number_value, first(department ORDER BY n DESC, department) AS text_value
    FROM (SELECT department, count(department) AS n FROM kept GROUP BY department)
    UNION ALL {union_each("SELECT '@', 'median', 0, median(@), NULL FROM kept", NUMBERS[:3])}
    UNION ALL SELECT 'monthly_salary', 'lower_bound', 0, lower_bound, NULL FROM fences
    UNION ALL SELECT 'monthly_salary', 'upper_bound', 0, upper_bound, NULL FROM fences
    UNION ALL {_RANGES}
    UNION ALL {_CATEGORIES}
"""

APPLY_SAVED_PREPARATION = f"""
    WITH {CLEANED_OUTCOMES},
    arrivals AS (SELECT DISTINCT * FROM {nan_to_null("current_employees")})
    SELECT * REPLACE ({scaled()})
    FROM {encoded(capped(filled("arrivals")), ["gender"], drop_first=True)}
    WHERE gender IS NOT NULL
"""

ASSEMBLE_FEATURES = f"""
    SELECT employee_id, monthly_salary AS label,
        list_concat(
            [age, gender, years_experience, performance_score, attrition], dept_flags, city_flags
        )::DOUBLE[] AS features
    FROM ({PREPARE_MODEL_READY})
"""

ENCODE_NAMED_INDICATORS = f"""
    WITH {CLEANED_RECORDS}
    SELECT DISTINCT message_id, (len(departments) + len(cities))::INT AS indicator_count,
        'Dept_' || departments[list_position(departments, department)] AS dept_column,
        list_position(departments, department) AS dept_column_no,
        'City_' || cities[list_position(cities, city)] AS city_column,
        (len(departments) + list_position(cities, city))::INT AS city_column_no
    FROM (
        SELECT *, coalesce({categories("department")}, []) AS departments,
            coalesce({categories("city")}, []) AS cities
        FROM {filled("employee_feed")}
    )
"""

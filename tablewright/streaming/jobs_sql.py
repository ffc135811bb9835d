"""DuckDB SQL for the expected output of the streaming jobs once all input is processed."""

from tablewright.plans.employees_sql import (
    CLEANED_RECORDS,
    FIELD_LIST,
    FIRST_RECORDS,
    NUMBERS,
    capped,
    filled,
    is_lower,
    union_each,
    nan_to_null,
)
from tablewright.plans.exports_sql import CHECKED_LINES
from tablewright.plans.monitoring_sql import SCORES, classification_metrics_sql

_MESSAGES = f"(SELECT DISTINCT * FROM {nan_to_null('employee_feed')})"

STREAM_LOAD_CSV = f"""
    SELECT file_name, count(*) FILTER (line_no <> 1 AND reason IS NULL) AS loaded_rows,
        count(*) FILTER (line_no <> 1 AND reason IS NOT NULL) AS rejected_rows
    FROM {CHECKED_LINES} GROUP BY file_name
"""

STREAM_DEDUPLICATE_FEED = f"SELECT DISTINCT {FIELD_LIST} FROM {_MESSAGES}"

STREAM_CLEAN_FEED = f"""
    WITH {CLEANED_RECORDS} SELECT message_id, {FIELD_LIST} FROM {capped(filled(_MESSAGES))}
"""

STREAM_UPSERT_EMPLOYEES = f"""
    SELECT {FIELD_LIST}, message_id, changed_at FROM {_MESSAGES}
    QUALIFY row_number() OVER (
        PARTITION BY employee_id ORDER BY changed_at DESC, message_id DESC
    ) = 1
    UNION ALL
    SELECT {FIELD_LIST}, NULL, NULL FROM {FIRST_RECORDS} ANTI JOIN employee_feed USING (employee_id)
"""

STREAM_DAILY_QUALITY = f"""
    SELECT changed_at::DATE AS change_date, count(*) AS messages,
        count(*) - count(age) AS missing_age,
        count(*) - count(department) AS missing_department,
        count(*) - count(years_experience) AS missing_experience,
        count(*) - count(monthly_salary) AS missing_salary,
        count(*) FILTER ({is_lower("city")}) AS lowercase_cities
    FROM {_MESSAGES} GROUP BY change_date
"""

STREAM_RUNNING_STATISTICS = union_each(
    f"""
    SELECT '@' AS feature, count(@) AS value_count, avg(@) AS mean_value,
        stddev_samp(@) AS std_value, min(@)::DOUBLE AS min_value, max(@)::DOUBLE AS max_value
    FROM {_MESSAGES}
    """,
    NUMBERS,
)

STREAM_DAILY_CLASSIFIER_METRICS = classification_metrics_sql(
    SCORES, "model_name, scored_at::DATE AS score_date"
)

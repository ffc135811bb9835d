"""Shared DuckDB SQL fragments used to build the job queries."""

from collections.abc import Iterable

NUMBERS = ("age", "years_experience", "monthly_salary", "performance_score")
FIELDS = (
    "employee_id",
    "age",
    "gender",
    "department",
    "city",
    "years_experience",
    "monthly_salary",
    "performance_score",
    "attrition",
)
FIELD_LIST = ", ".join(FIELDS)

_SPACE = r"[\s\v\x{85}\p{Z}]"
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"


def render_each(template: str, columns: Iterable[str], separator: str = ", ") -> str:
    """Substitute each column name for ``@`` in the template and join the results."""
    return separator.join(template.replace("@", column) for column in columns)


def union_each(template: str, columns: Iterable[str]) -> str:
    return render_each(template, columns, "\nUNION ALL\n")


def nan_to_null(table: str) -> str:
    replacements = render_each("IF(isnan(@), NULL, @) AS @", NUMBERS[:3])
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def normalize_text(text: str) -> str:
    stripped = f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"
    tokens = f"regexp_extract_all({stripped}, '[{_CASED}]+|[^{_CASED}]+')"
    return f"array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {tokens}], '')"


def is_lower(text: str) -> str:
    has_upper = rf"regexp_matches({text}, '[\p{{Lu}}\p{{Lt}}]')"
    return rf"coalesce(regexp_matches({text}, '\p{{Ll}}') AND NOT {has_upper}, false)"


def ratio(numerator: str, denominator: str, digits: int) -> str:
    """Build SQL for the exact ratio of two non-negative integers, rounded half to even."""
    dividend = f"(({numerator})::HUGEINT * {10**digits})"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    half_up = f"(2 * {dividend} + {divisor}) // (2 * {divisor})"
    tie_correction = f"(2 * {dividend} % (4 * {divisor}) = {divisor})::INT"
    return f"({half_up} - {tie_correction})::DOUBLE / {10**digits}"


def rounded(value: str, digits: int) -> str:
    """Build SQL that rounds a double half to even, based on its decimal string representation."""
    unscaled_value = (
        f"replace(abs({value})::VARCHAR::DECIMAL(38, 18)::VARCHAR, '.', '')"
    )
    return f"sign({value}) * {ratio(unscaled_value, str(10**18), digits)} + 0.0"


def scaled(columns: Iterable[str] = NUMBERS) -> str:
    """Build SQL that min-max scales the columns using their ranges in ``cleaned``."""
    value_range = "(SELECT coalesce(nullif(max(@) - min(@), 0), 1) FROM cleaned)"
    return render_each(
        f"(@ - (SELECT min(@) FROM cleaned)) / {value_range} AS @", columns
    )


def categories(column: str) -> str:
    return f"(SELECT list_sort(list_distinct(list({column}))) FROM cleaned)"


def encoded(table: str, label_columns: Iterable[str], drop_first: bool) -> str:
    """Build SQL to label- and one-hot encode a cleaned table with categories from ``cleaned``."""
    category_slice = "[2:]" if drop_first else ""
    codes = render_each(
        f"list_position({categories('@')}, @)::BIGINT - 1 AS @", label_columns
    )
    return f"""(
        SELECT * EXCLUDE (department, city, departments, cities) REPLACE ({codes}),
            [(department IS NOT DISTINCT FROM item)::INT FOR item IN departments] AS dept_flags,
            [(city IS NOT DISTINCT FROM item)::INT FOR item IN cities] AS city_flags
        FROM (
            SELECT *, {categories("department")}{category_slice} AS departments,
                {categories("city")}{category_slice} AS cities
            FROM {table}
        )
    )"""


def filled(table: str) -> str:
    """Build SQL that normalizes cities and imputes nulls with the median or mode of ``kept``."""
    medians = render_each("coalesce(@, (SELECT median(@) FROM kept)) AS @", NUMBERS[:3])
    mode = """(
        SELECT department FROM kept WHERE department IS NOT NULL
        GROUP BY department ORDER BY count(*) DESC, department LIMIT 1
    )"""
    return f"""(
        SELECT * REPLACE (
            {medians}, coalesce(department, {mode}) AS department, {normalize_text("city")} AS city
        ) FROM {table}
    )"""


def capped(table: str) -> str:
    """Build SQL that clips an imputed table's salaries to the IQR bounds in ``fences``."""
    lower_bound = "(SELECT lower_bound FROM fences)"
    upper_bound = "(SELECT upper_bound FROM fences)"
    salary = f"least(greatest(monthly_salary, {lower_bound}), {upper_bound})"
    return f"(SELECT * REPLACE ({salary} AS monthly_salary) FROM {table})"


def fences(table: str, column: str) -> str:
    return f"""(
        SELECT quantile_cont({column}, 0.25) AS q1, quantile_cont({column}, 0.75) AS q3, q3 - q1 AS iqr,
            q1 - 1.5 * iqr AS lower_bound, q3 + 1.5 * iqr AS upper_bound
        FROM {table}
    )"""


def cleaning_ctes(raw_query: str, dedup_query: str) -> str:
    """Build the ``raw``, ``kept`` (deduplicated), ``filled``, ``fences`` and ``cleaned`` CTEs."""
    return f"""
        raw AS {raw_query},
        kept AS ({dedup_query}),
        filled AS {filled("kept")},
        fences AS {fences("filled", "monthly_salary")},
        cleaned AS {capped("filled")}
    """


RECORDS = nan_to_null("employee_records")
CLEANED_RECORDS = cleaning_ctes(
    RECORDS, f"SELECT min(row_id) AS row_id, {FIELD_LIST} FROM raw GROUP BY ALL"
)
CLEANED_OUTCOMES = cleaning_ctes(
    nan_to_null("employee_outcomes"), "SELECT DISTINCT * FROM raw"
)
FIRST_RECORDS = f"""(
    SELECT * FROM {RECORDS} QUALIFY row_id = min(row_id) OVER (PARTITION BY employee_id)
)"""


def histogram(query: str) -> str:
    """Build SQL for a 15-bin histogram of the query's ``value`` column."""
    return f"""(
        WITH present AS (SELECT value FROM ({query}) WHERE value IS NOT NULL),
        span AS (
            SELECT IF(min(value) = max(value), 0.5, 0) AS pad,
                min(value) - pad AS low, max(value) + pad AS high, unnest(range(1, 16)) AS bin_no
            FROM present HAVING count(*) > 0
        ),
        bins AS (
            SELECT bin_no::INT AS bin_no, low + (high - low) * (bin_no - 1) / 15 AS bin_start,
                low + (high - low) * bin_no / 15 AS bin_end
            FROM span
        )
        SELECT bins.*, count(value) AS row_count
        FROM bins LEFT JOIN present ON value >= bin_start AND (value < bin_end OR bin_no = 15)
        GROUP BY ALL
    )"""

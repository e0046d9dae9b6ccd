"""DuckDB SQL fragments shared by the plans' reference queries."""

AGE_BAND = (
    "CASE WHEN age < 30 THEN 'Young' WHEN age < 50 THEN 'Middle' ELSE 'Senior' END"
)
SALARY_BAND = "CASE WHEN salary < 40000 THEN 'Low' WHEN salary < 70000 THEN 'Medium' ELSE 'High' END"
BANDS = f"{AGE_BAND} AS age_category, {SALARY_BAND} AS salary_category"
CITY_AND_AGE = f"city, {AGE_BAND} AS age_category"
STATISTICS = """count(*) AS customer_count, avg(salary) AS avg_salary,
    min(salary) AS min_salary, max(salary) AS max_salary"""

EXPORT_MONTH = "strftime(extract_date, '%Y-%m') AS year_month"
FIRST_DAY = "(SELECT min(extract_date) FROM customer_snapshots)"
LAST_DAY = "(SELECT max(extract_date) FROM customer_snapshots)"

DAILY_CUSTOMERS = """(
    SELECT * FROM customer_snapshots WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, extract_date ORDER BY landed_at DESC, row_id DESC) = 1)"""

LATEST_CHANGES = """(
    SELECT * FROM customer_changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1)"""

CURRENT_CUSTOMERS = f"""(
    SELECT * FROM customer_extract ANTI JOIN customer_changes USING (id)
    UNION ALL
    SELECT id, name, age, city, salary FROM {LATEST_CHANGES} WHERE op <> 'delete')"""


def parse_integer(text: str) -> str:
    """Return SQL that parses a string as a 64-bit integer, yielding null if invalid."""
    return f"""CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *')
        THEN TRY_CAST(trim({text}) AS BIGINT) END"""


def parse_decimal(text: str) -> str:
    """Return SQL that parses a decimal string as a finite double, yielding null if invalid."""
    number = f"TRY_CAST(trim({text}) AS DOUBLE)"
    pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({number})
        THEN {number} END"""


def fields(record: str) -> str:
    """Return SQL that splits a CSV record into a list of fields and unquotes them."""
    return f"""list_transform(
        regexp_extract_all(',' || {record}, ',("(?:[^"]|"")*|[^,]*)[^,]*', 1),
        lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:], '""', '"') ELSE f END)"""


PARSED_LINES = f"""(
    SELECT *, {parse_integer("f[1]")} AS id, nullif(f[2], '') AS name,
        {parse_decimal("f[3]")} AS age, nullif(f[4], '') AS city,
        {parse_decimal("f[5]")} AS salary
    FROM (
        SELECT *, {fields("line")} AS f FROM customer_lines
        WHERE trim(line, ' ') <> '' AND line <> 'id,name,age,city,salary'))"""

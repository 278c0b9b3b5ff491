"""DuckDB SQL equivalents of the passenger queries that can be expressed in SQL."""

from tidemill.plans.passengers import FEATURES
from tidemill.sources.tables import SCHEMAS

_IS_TRAINING = "coalesce(survived IN (0, 1), false)"


def _label_codes(name: str) -> str:
    return f"""(
        SELECT {name}, row_number() OVER (ORDER BY {name}) - 1 AS {name}_code
        FROM (SELECT DISTINCT {name} FROM passengers WHERE {_IS_TRAINING} AND {name} IS NOT NULL)
    )"""


def _impute_median(name: str) -> str:
    median_query = f"SELECT quantile_cont({name}, 0.5) FROM passengers WHERE {_IS_TRAINING} AND isfinite({name})"
    return f"CASE WHEN isfinite({name}) THEN {name} ELSE ({median_query}) END"


def _min_max_scale(name: str) -> str:
    min_expr, max_expr = (
        f"{agg_func}({name}::DOUBLE) FILTER (is_training) OVER ()"
        for agg_func in ("min", "max")
    )
    return f"({name} - {min_expr}) / coalesce(nullif({max_expr} - {min_expr}, 0), 1) AS {name}"


PASSENGER_FEATURES = f"""
WITH filled AS (
    SELECT passenger_id, {_IS_TRAINING} AS is_training, pclass, sex_code AS sex, {_impute_median("age")} AS age,
        sibsp::BIGINT + parch AS family_size, {_impute_median("fare")} AS fare
    FROM passengers LEFT JOIN {_label_codes("sex")} USING (sex)
)
SELECT passenger_id, is_training, {", ".join(map(_min_max_scale, FEATURES))}
FROM (SELECT * REPLACE (CASE WHEN fare > -1 THEN ln(1 + fare) END AS fare) FROM filled)
"""

LABEL_CODES = f"""
SELECT passenger_id, sex_code, ticket_code,
    (sex IS NOT NULL AND sex_code IS NULL) OR (ticket IS NOT NULL AND ticket_code IS NULL) AS unseen
FROM passengers LEFT JOIN {_label_codes("sex")} USING (sex) LEFT JOIN {_label_codes("ticket")} USING (ticket)
"""

VALUE_COUNTS = """
SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS place
FROM (
    SELECT column_name, value, count(*) AS n
    FROM (UNPIVOT passengers ON sex, embarked, cabin, ticket INTO NAME column_name VALUE value) GROUP BY ALL
)
"""

SURVIVAL_RATE_BY_FAMILY = f"""
SELECT sibsp::BIGINT + parch AS family_size, count(*) AS n, avg(survived) AS survival_rate
FROM passengers WHERE {_IS_TRAINING} AND family_size IS NOT NULL GROUP BY ALL
"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT split, '{name}' AS column_name, '{data_type}' AS data_type,
        count(*) AS total_rows, count(v) AS non_null, count(DISTINCT v) AS distinct_values
    FROM (
        SELECT CASE WHEN {_IS_TRAINING} THEN 'train' ELSE 'test' END AS split,
            CASE WHEN '{data_type}' <> 'double' OR {name}::VARCHAR NOT LIKE '%nan' THEN {name} END AS v
        FROM passengers
    ) GROUP BY split
    """
    for name, data_type in (
        column.split() for column in SCHEMAS["passengers"].split(", ")
    )
)

"""DuckDB versions of the housing queries that can be expressed in SQL."""

from tidemill.plans.housing import FEATURES, NUMERIC_COLUMNS, TARGET, TRIAL_WEIGHTS

_SPLIT_CTE = """
WITH tracts AS (
    SELECT *, CASE WHEN row_number() OVER (ORDER BY md5('2018:' || tract_id)) <= ceil(count(*) OVER () / 4)
        THEN 'test' ELSE 'train' END AS split
    FROM house_tracts
)
"""


def _finite_or_null(name: str) -> str:
    return f"CASE WHEN isfinite({name}) THEN {name} END"


def _standardise(name: str) -> str:
    train_value = f"CASE WHEN split = 'train' THEN {_finite_or_null(name)} END"
    stddev = f"coalesce(nullif(stddev_pop({train_value}) OVER (), 0), 1)"
    return (
        f"({_finite_or_null(name)} - avg({train_value}) OVER ()) / {stddev} AS {name}"
    )


TRAIN_TEST_SPLIT = f"{_SPLIT_CTE} SELECT tract_id, split FROM tracts"
STANDARDISED_FEATURES = f"{_SPLIT_CTE} SELECT tract_id, split, {', '.join(map(_standardise, FEATURES))} FROM tracts"

NUMERIC_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS minimum,
        quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS maximum
    FROM (SELECT {_finite_or_null(name)} AS v FROM house_tracts)
    """ for name in NUMERIC_COLUMNS)

VALUE_CORRELATIONS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS n, nullif(corr({name}, median_value), 'nan'::DOUBLE) AS correlation
    FROM house_tracts WHERE isfinite({name}) AND isfinite(median_value)
    """ for name in FEATURES)

_ERRORS = f"""
SELECT *, 1 + {" + ".join(map("{} * {}".format, FEATURES, TRIAL_WEIGHTS))} - {TARGET} AS error
FROM house_tracts WHERE {" AND ".join(f"isfinite({name})" for name in (*FEATURES, TARGET))}
"""
COST_AND_GRADIENT = f"WITH errors AS ({_ERRORS}) " + " UNION ALL ".join(
    f"SELECT '{term}' AS term, avg(error * {factor}) AS value, count(*) AS n FROM errors HAVING n > 0"
    for term, factor in {
        "cost": "error / 2",
        "intercept": 1,
        **{name: name for name in FEATURES},
    }.items()
)

"""The country study in DuckDB SQL, written for clarity rather than speed."""

_YEARS = range(2006, 2016)


def _parse_double(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


def _field_by_header(header: object) -> str:
    return f"fields[list_position(titles, '{header}')]"


def _parse_count(header: str) -> str:
    return rf"CASE WHEN regexp_full_match({_field_by_header(header)}, '[+-]?\d+') THEN try_cast({_field_by_header(header)} AS BIGINT) END"


def _place(metric: str) -> str:
    order_by = f"{metric} DESC NULLS LAST, rank, energy_position, gdp_position"
    return f"row_number() OVER (PARTITION BY edition_id ORDER BY {order_by})"


_PANEL_CTES = rf"""
WITH files AS (
    SELECT edition_id, kind, regexp_split_to_array(regexp_replace(file_text, '\r?\n$', ''), '\r?\n') AS lines,
        CASE kind WHEN 'energy' THEN 18 WHEN 'gdp' THEN 5 ELSE 1 END AS header_no,
        len(lines) - CASE kind WHEN 'energy' THEN 38 ELSE 0 END AS last_no
    FROM country_reports
), parsed AS (
    SELECT *, [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS fields
    FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files)
), body AS (
    SELECT *, (row_number() OVER (PARTITION BY edition_id, kind ORDER BY line_no))::INT AS position
    FROM parsed
    JOIN (SELECT edition_id, kind, fields AS titles FROM parsed WHERE line_no = header_no) USING (edition_id, kind)
    WHERE line_no > header_no AND line_no <= last_no AND line <> ''
), energy AS (
    SELECT edition_id, position,
        CASE name WHEN 'Republic of Tavor' THEN 'South Tavor'
            WHEN 'United Cantons of Merovane' THEN 'United Cantons' ELSE name END AS country,
        {_parse_double("fields[4]")} * 1000000 AS energy_supply,
        {_parse_double("fields[5]")} AS energy_per_capita,
        {_parse_double("fields[6]")} AS renewable_share
    FROM (SELECT *, regexp_replace(regexp_replace(fields[3], '[0-9]', '', 'g'), '(?s) \(.*', '') AS name FROM body)
    WHERE kind = 'energy'
), gdp AS (
    SELECT edition_id, position,
        CASE {_field_by_header("Country Name")} WHEN 'Tavor, Rep.' THEN 'South Tavor' WHEN 'Istrel, Free Rep.' THEN 'Istrel'
            ELSE {_field_by_header("Country Name")} END AS country,
        {", ".join(f"{_parse_double(_field_by_header(year))} AS gdp_{year}" for year in _YEARS)}
    FROM body WHERE kind = 'gdp'
), ranking AS (
    SELECT edition_id, position AS rank, {_field_by_header("Country")} AS country,
        {_parse_count("Citable documents")} AS citable_documents, {_parse_count("Citations")} AS citations,
        {_parse_count("Self-citations")} AS self_citations
    FROM body WHERE kind = 'ranking'
), panel AS (
    SELECT r.edition_id, r.rank, e.position AS energy_position, g.position AS gdp_position,
        r.* EXCLUDE (edition_id, rank), e.* EXCLUDE (edition_id, position, country),
        g.* EXCLUDE (edition_id, position, country)
    FROM ranking r
    JOIN energy e ON e.edition_id = r.edition_id AND e.country = r.country
    JOIN gdp g ON g.edition_id = r.edition_id AND g.country = r.country
    WHERE r.rank <= 15
), measured AS (
    SELECT *, list_avg([{", ".join(f"gdp_{year}" for year in _YEARS)}]) AS avg_gdp,
        energy_supply / nullif(energy_per_capita, 0) AS population,
        self_citations / nullif(citations, 0) AS ratio
    FROM panel
)
"""

ENERGY_ROWS = f"{_PANEL_CTES} SELECT * FROM energy"
GDP_ROWS = f"{_PANEL_CTES} SELECT * FROM gdp"
RANKING_ROWS = f"{_PANEL_CTES} SELECT * FROM ranking"
COUNTRY_PANEL = f"{_PANEL_CTES} SELECT * FROM panel"
AVERAGE_GDP = f"{_PANEL_CTES} SELECT edition_id, ({_place('avg_gdp')})::INT AS place, country, avg_gdp FROM measured"

UNMATCHED_COUNTRIES = f"""{_PANEL_CTES}
SELECT edition_id, rank, country, 'energy' AS missing_from
FROM ranking ANTI JOIN energy USING (edition_id, country) WHERE rank <= 15
UNION ALL
SELECT edition_id, rank, country, 'gdp' FROM ranking ANTI JOIN gdp USING (edition_id, country) WHERE rank <= 15
"""

CONTINENT_POPULATION = f"""{_PANEL_CTES}
SELECT edition_id,
    CASE WHEN country IN ('Ardavia', 'Belmora', 'Corvane', 'United Cantons') THEN 'Norreach'
        WHEN country IN ('Dravonia', 'Eskarel', 'Istrel', 'South Tavor') THEN 'Ostreach'
        WHEN country IN ('Fenmark', 'Galdria', 'Halvane') THEN 'Sudreach' ELSE country END AS continent,
    count(*) AS countries, coalesce(sum(population), 0) AS population_sum, avg(population) AS population_mean,
    coalesce(stddev_samp(population), 0) AS population_std
FROM measured GROUP BY ALL
"""

STUDY_ANSWERS = f"""{_PANEL_CTES}
SELECT edition_id, count(*) AS panel_rows,
    max(gdp_2015 - gdp_2006) FILTER (by_gdp = 6) AS gdp_change,
    max(country) FILTER (by_ratio = 1) AS self_citation_country,
    max(ratio) FILTER (by_ratio = 1) AS self_citation_ratio,
    max(country) FILTER (by_population = 3) AS third_populous_country,
    nullif(corr(citable_documents / nullif(population, 0), energy_per_capita), 'nan'::DOUBLE) AS correlation
FROM (
    SELECT *, {_place("avg_gdp")} AS by_gdp, {_place("ratio")} AS by_ratio, {_place("population")} AS by_population
    FROM measured
) GROUP BY ALL
"""

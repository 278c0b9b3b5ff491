import pytest

from tests.support import assert_matches_sql, assert_rows, sorted_rows, write_tables
from tidemill.plans import countries, countries_sql
from tidemill.sources.store import FolderStore

QUERIES = [
    (countries.energy_report_scan, countries_sql.ENERGY_ROWS),
    (countries.gdp_report_scan, countries_sql.GDP_ROWS),
    (countries.ranking_report_scan, countries_sql.RANKING_ROWS),
    (countries.country_panel, countries_sql.COUNTRY_PANEL),
    (countries.unmatched_countries, countries_sql.UNMATCHED_COUNTRIES),
    (countries.country_average_gdp, countries_sql.AVERAGE_GDP),
    (countries.continent_population, countries_sql.CONTINENT_POPULATION),
    (countries.country_study, countries_sql.STUDY_ANSWERS),
]
parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"), QUERIES, ids=[query.__name__ for query, _ in QUERIES]
)


def energy(*lines, end="\n"):
    return end.join([*[""] * 17, "header", *lines, *[""] * 38]) + end


def gdp(*lines):
    return "\n".join(["source", "", "", "", *lines])


def ranking(*lines):
    return (
        "\n".join(
            [
                "Country,Region,Documents,Citable documents,Citations,Self-citations",
                *lines,
            ]
        )
        + "\n"
    )


EDGE_CASE_REPORTS = [
    (
        1,
        "energy",
        energy(
            ",1,Republic of Tavor12,10,5,1.5e1",
            "",
            ',2,"Istrel (Free, State) (x)3",...,0,NaN',
            ',3,"Say ""hi""",1e999, 7,.5',
            ",4,Ardavia,4,2",
            ",5,Ardavia,6,2,1d",
            ",6,,1,1,1",
            end="\r\n",
        ),
    ),
    (
        1,
        "gdp",
        gdp(
            '2015,,"Country Name",2006,2006',
            '9,,"Tavor, Rep.",3,77',
            ',,"Istrel, Free Rep."',
            "1,,Ardavia,2",
        ),
    ),
    (
        1,
        "ranking",
        ranking(
            "Istrel,r,1,2.0,0,5",
            "",
            "South Tavor,r,1,4,10,5",
            "Nowhere",
            ",r",
            "Ardavia,r,1,1,,1",
        ),
    ),
    (2, "energy", "too\nshort\n"),
    (2, "gdp", None),
    (2, "ranking", ""),
    (-3, "energy", energy(",,Ardavia,1,1,1", ",,Belmora,1,1,1")),
    (-3, "gdp", gdp("Country Name", "Ardavia", "Belmora")),
    (-3, "ranking", ranking(*["Ardavia,r,1,1,1,1"] * 15, "Belmora,r,1,1,1,1")),
    (4, "other/kind", "x"),
]


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("countries"), country_reports=EDGE_CASE_REPORTS
    )


@parametrize_queries
def test_query_matches_sql(spark, small, query, sql):
    assert_matches_sql(query(spark, small), small, sql)


@parametrize_queries
def test_query_matches_sql_on_edge_case_reports(spark, odd, query, sql):
    assert_matches_sql(query(spark, odd), odd, sql)


def test_energy_report_parses_to_expected_rows(spark, odd):
    assert_rows(
        countries.energy_report_scan(spark, odd).where("edition_id = 1"),
        [
            (1, 1, "South Tavor", 1e7, 5.0, 15.0),
            (1, 2, "Istrel", None, 0.0, None),
            (1, 3, 'Say "hi"', None, None, 0.5),
            (1, 4, "Ardavia", 4e6, 2.0, None),
            (1, 5, "Ardavia", 6e6, 2.0, None),
            (1, 6, None, 1e6, 1.0, 1.0),
        ],
    )


def test_country_study_matches_expected_values(spark, tmp_path):
    # Country n has n million people, 10 * n energy per capita, n citable documents per million and mean GDP 100 - n.
    names = dict(enumerate(["Aa", "Bb", "Cc", "Dd", "Ee", "Ff", "Gg"], start=1))
    reports = {
        "energy": energy(
            *(f",,{name},{10 * n * n},{10 * n},1" for n, name in names.items())
        ),
        "gdp": gdp(
            "Country Name,2006,2015",
            *(f"{name},{100 - 2 * n},100" for n, name in names.items()),
        ),
        "ranking": ranking(
            *(f"{name},r,1,{n * n},10,{n % 4}" for n, name in names.items())
        ),
    }
    folder = write_tables(
        tmp_path, country_reports=[(1, kind, text) for kind, text in reports.items()]
    )
    assert_rows(
        countries.country_study(spark, folder), [(1, 7, 12.0, "Cc", 0.3, "Ee", 1.0)]
    )


def test_year_columns_resolve_to_first_matching_header(spark, odd):
    first_row = sorted_rows(
        countries.gdp_report_scan(spark, odd).where("edition_id = 1")
    )[0]
    assert first_row == (1, 1, "South Tavor", 3.0, *[None] * 8, 9.0)


def test_rank_sixteen_is_excluded_when_top_ranks_are_duplicates(spark, odd):
    assert {
        row[4]
        for row in sorted_rows(
            countries.country_panel(spark, odd).where("edition_id = -3")
        )
    } == {"Ardavia"}


def test_run_country_study_writes_output_tables(spark, odd, tmp_path):
    source_dir = tmp_path / "report files"
    source_dir.mkdir()
    for edition_id, kind, text in EDGE_CASE_REPORTS[:-1]:
        (source_dir / f"{edition_id}-{kind}.csv").write_bytes((text or "").encode())
    (source_dir / "notes.csv").write_text("not a report")
    countries.run_country_study(spark, str(source_dir), str(tmp_path / "tables"))
    store = FolderStore(spark, str(tmp_path / "tables"))
    assert_matches_sql(store.read("country_panel"), odd, countries_sql.COUNTRY_PANEL)
    assert_matches_sql(
        store.read("country_average_gdp"), odd, countries_sql.AVERAGE_GDP
    )
    assert_matches_sql(
        store.read("continent_population"), odd, countries_sql.CONTINENT_POPULATION
    )
    assert_matches_sql(store.read("country_study"), odd, countries_sql.STUDY_ANSWERS)

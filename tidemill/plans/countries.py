"""Country study: join each edition's energy, GDP and research ranking reports and compute summary metrics.

An edition is one release of the three report files. Its panel is built from the top 15 ranking rows, so window
partitions and aggregation groups stay small regardless of the number of editions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    format_string,
    lit,
    regexp_extract,
    row_number,
    stddev_samp,
    try_divide,
    when,
)

from tidemill.functions.numeric import (
    correlation,
    row_mean,
    sum_or_zero,
    to_number,
    to_long,
)
from tidemill.functions.text import recode, strip_footnotes
from tidemill.operators.partitioning import repartition_if_small
from tidemill.sources.files import read_files, write_files
from tidemill.sources.reports import scan_reports
from tidemill.sources.store import Target, open_store
from tidemill.sources.tables import read_table
from tidemill.workspace import cached, run_concurrently, new_temp_path

# Map country names in the energy and GDP reports to the spellings used in the ranking report.
ENERGY_NAMES = {
    "Republic of Tavor": "South Tavor",
    "United Cantons of Merovane": "United Cantons",
}
GDP_NAMES = {"Tavor, Rep.": "South Tavor", "Istrel, Free Rep.": "Istrel"}

# Continent lookup for the top-ranked countries. Unmapped countries fall back to their own name.
CONTINENTS = {
    "Ardavia": "Norreach",
    "Belmora": "Norreach",
    "Corvane": "Norreach",
    "United Cantons": "Norreach",
    "Dravonia": "Ostreach",
    "Eskarel": "Ostreach",
    "Istrel": "Ostreach",
    "South Tavor": "Ostreach",
    "Fenmark": "Sudreach",
    "Galdria": "Sudreach",
    "Halvane": "Sudreach",
}

# Number of lines to skip before and after the table in a report file.
ENERGY_SKIP_LINES = {"preamble": 17, "footer": 38}
GDP_SKIP_LINES = {"preamble": 4, "footer": 0}

REPORT_KINDS = ("energy", "gdp", "ranking")
GDP_YEARS = {f"gdp_{year}": str(year) for year in range(2006, 2016)}
CITATION_COUNTS = {
    "citable_documents": "Citable documents",
    "citations": "Citations",
    "self_citations": "Self-citations",
}
GIGAJOULES_PER_PETAJOULE = 1_000_000
TOP_N_COUNTRIES = 15
PANEL_KEY = ("edition_id", "rank", "energy_position", "gdp_position")


def _select_report_files(reports: DataFrame, kind: str) -> DataFrame:
    return reports.where(col("kind") == kind).select("edition_id", "file_text")


def parse_energy_reports(
    reports: DataFrame, name_mapping: Mapping[str, str] = ENERGY_NAMES
) -> DataFrame:
    """Parse the energy reports, converting supply to gigajoules and normalising country names."""
    fields = {
        "country": 2,
        "energy_supply": 3,
        "energy_per_capita": 4,
        "renewable_share": 5,
    }
    return scan_reports(
        _select_report_files(reports, "energy"),
        "file_text",
        fields,
        **ENERGY_SKIP_LINES,
    ).withColumns(
        {
            "country": recode(strip_footnotes(col("country")), name_mapping),
            "energy_supply": to_number(col("energy_supply")) * GIGAJOULES_PER_PETAJOULE,
            "energy_per_capita": to_number(col("energy_per_capita")),
            "renewable_share": to_number(col("renewable_share")),
        }
    )


def parse_gdp_reports(
    reports: DataFrame, name_mapping: Mapping[str, str] = GDP_NAMES
) -> DataFrame:
    """Parse the GDP reports for 2006 to 2015, locating the columns by each file's header."""
    raw_df = scan_reports(
        _select_report_files(reports, "gdp"),
        "file_text",
        {"country": "Country Name", **GDP_YEARS},
        **GDP_SKIP_LINES,
    )
    gdp_columns = {name: to_number(col(name)) for name in GDP_YEARS}
    return raw_df.withColumns(
        {"country": recode(col("country"), name_mapping), **gdp_columns}
    )


def parse_ranking_reports(reports: DataFrame) -> DataFrame:
    """Parse the research ranking reports, using each row's position in the file as its ``rank``."""
    raw_df = scan_reports(
        _select_report_files(reports, "ranking"),
        "file_text",
        {"country": "Country", **CITATION_COUNTS},
    )
    count_columns = {name: to_long(col(name)) for name in CITATION_COUNTS}
    return raw_df.withColumns(count_columns).withColumnRenamed("position", "rank")


def build_panel(
    reports: DataFrame,
    top_n: int = TOP_N_COUNTRIES,
    energy_names: Mapping[str, str] = ENERGY_NAMES,
    gdp_names: Mapping[str, str] = GDP_NAMES,
) -> DataFrame:
    """Join each edition's ``top_n`` ranked countries to their energy and GDP data.

    The rank filter runs before the inner joins, so a country missing from either report is dropped and not replaced.
    """
    join_keys = ["edition_id", "country"]
    panel = (
        parse_ranking_reports(reports)
        .where(col("rank") <= top_n)
        .join(
            parse_energy_reports(reports, energy_names).withColumnRenamed(
                "position", "energy_position"
            ),
            join_keys,
        )
        .join(
            parse_gdp_reports(reports, gdp_names).withColumnRenamed(
                "position", "gdp_position"
            ),
            join_keys,
        )
    )
    return panel.select(
        *PANEL_KEY, *(name for name in panel.columns if name not in PANEL_KEY)
    )


def _population() -> Column:
    return try_divide("energy_supply", "energy_per_capita")


def _rank_by(metric: str) -> Column:
    return row_number().over(
        Window.partitionBy("edition_id").orderBy(
            desc_nulls_last(metric), *PANEL_KEY[1:]
        )
    )


def average_gdp(panel: DataFrame) -> DataFrame:
    """Rank countries within each edition by mean GDP, ignoring missing years."""
    avg_gdp_df = panel.withColumn("avg_gdp", row_mean(GDP_YEARS))
    return avg_gdp_df.select(
        "edition_id", _rank_by("avg_gdp").alias("place"), "country", "avg_gdp"
    )


def population_by_continent(
    panel: DataFrame, continents: Mapping[str, str] = CONTINENTS
) -> DataFrame:
    """Aggregate estimated population by edition and continent: country count, sum, mean and sample stddev."""
    return panel.groupBy(
        "edition_id", recode(col("country"), continents).alias("continent")
    ).agg(
        count("*").alias("countries"),
        sum_or_zero(_population()).alias("population_sum"),
        avg(_population()).alias("population_mean"),
        coalesce(stddev_samp(_population()), lit(0.0)).alias("population_std"),
    )


def study_answers(panel: DataFrame) -> DataFrame:
    """Return one row of study results per edition; a result is null if the edition has too few countries.

    The results are the 2006 to 2015 GDP change of the sixth-largest economy, the country with the highest
    self-citation ratio, the third most populous country, and the correlation between citable documents per capita
    and energy supply per capita.
    """
    metrics = {
        "avg_gdp": row_mean(GDP_YEARS),
        "citation_ratio": try_divide("self_citations", "citations"),
        "population": _population(),
    }
    ranked_df = panel.withColumns(metrics).withColumns(
        {f"{name}_place": _rank_by(name) for name in metrics}
    )

    def value_at_rank(metric: str, rank: int, value: Column) -> Column:
        return F.max(when(col(f"{metric}_place") == rank, value))

    return ranked_df.groupBy("edition_id").agg(
        count("*").alias("panel_rows"),
        value_at_rank("avg_gdp", 6, col("gdp_2015") - col("gdp_2006")).alias(
            "gdp_change"
        ),
        value_at_rank("citation_ratio", 1, col("country")).alias(
            "self_citation_country"
        ),
        value_at_rank("citation_ratio", 1, col("citation_ratio")).alias(
            "self_citation_ratio"
        ),
        value_at_rank("population", 3, col("country")).alias("third_populous_country"),
        correlation(
            try_divide("citable_documents", "population"), col("energy_per_capita")
        ).alias("correlation"),
    )


def read_report_folder(spark: SparkSession, source: str) -> DataFrame:
    """Read the ``<edition>-<kind>.csv`` files in ``source`` as ``(edition_id, kind, file_text)`` rows."""
    filename_pattern = rf"\A(-?\d+)-({'|'.join(REPORT_KINDS)})\.csv\z"
    reports = read_files(spark, source, "*.csv").where(
        col("name").rlike(filename_pattern)
    )
    return reports.select(
        regexp_extract("name", filename_pattern, 1)
        .try_cast("bigint")
        .alias("edition_id"),
        regexp_extract("name", filename_pattern, 2).alias("kind"),
        col("content").cast("string").alias("file_text"),
    )


def run_country_study(
    spark: SparkSession,
    source: str,
    target: Target,
    energy_names: Mapping[str, str] = ENERGY_NAMES,
    gdp_names: Mapping[str, str] = GDP_NAMES,
    continents: Mapping[str, str] = CONTINENTS,
) -> DataFrame:
    """Run the study on a report folder, write the panel, two summaries and the results, and return the results.

    The files must be named ``<edition>-energy.csv``, ``<edition>-gdp.csv`` and ``<edition>-ranking.csv``.
    """
    store = open_store(spark, target)
    reports = read_report_folder(spark, source)
    with cached(reports):
        panel = store.replace(
            "country_panel",
            build_panel(reports, TOP_N_COUNTRIES, energy_names, gdp_names),
        )
    results, *_ = run_concurrently(
        spark,
        lambda: store.replace("country_study", study_answers(panel)),
        lambda: store.replace("country_average_gdp", average_gdp(panel)),
        lambda: store.replace(
            "continent_population", population_by_continent(panel, continents)
        ),
    )
    return results


def _read_reports(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, folder, "country_reports"), "edition_id"
    )


def energy_report_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the country rows of all energy reports; unparseable numbers become null."""
    return parse_energy_reports(_read_reports(spark, folder))


def gdp_report_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows of all GDP reports, keeping only the years 2006 to 2015."""
    return parse_gdp_reports(_read_reports(spark, folder))


def ranking_report_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows of all research ranking reports, with their ranks and citation counts."""
    return parse_ranking_reports(_read_reports(spark, folder))


def country_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Join each edition's top 15 countries to their energy and GDP data on the normalised country name."""
    return build_panel(_read_reports(spark, folder))


def unmatched_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top-ranked countries dropped by the panel joins, one row per unmatched report, for reconciliation."""
    reports = _read_reports(spark, folder)
    top_countries = parse_ranking_reports(reports).where(col("rank") <= TOP_N_COUNTRIES)
    expected_df = top_countries.select(
        "edition_id",
        "rank",
        "country",
        explode(lit(["energy", "gdp"])).alias("missing_from"),
    )
    energy, gdp = (
        df.select("edition_id", "country", lit(kind).alias("missing_from"))
        for kind, df in (
            ("energy", parse_energy_reports(reports)),
            ("gdp", parse_gdp_reports(reports)),
        )
    )
    return expected_df.join(
        energy.unionByName(gdp), energy.columns, "left_anti"
    ).select(expected_df.columns)


def country_average_gdp(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each edition's top countries by their ten-year mean GDP."""
    return average_gdp(country_panel(spark, folder))


def continent_population(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the population of each edition's top countries, estimated from energy data, by continent."""
    return population_by_continent(country_panel(spark, folder))


def country_study(spark: SparkSession, folder: str, target: Target = None) -> DataFrame:
    """Export the stored reports to files, run the full study on them and return one row of results per edition."""
    reports = _read_reports(spark, folder).where(col("kind").isin(*REPORT_KINDS))
    filename = format_string("%d-%s.csv", "edition_id", "kind")
    staging_path = new_temp_path(spark, "country-reports")
    write_files(
        reports.select(filename.alias("name"), col("file_text").alias("content")),
        staging_path,
    )
    return run_country_study(spark, staging_path, target)

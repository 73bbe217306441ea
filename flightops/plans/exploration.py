"""Exploration jobs over the flight table: rates, routes, profiles, lookups and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightops.operators import approx, fairness, lookups, prepare, profiling, rates, rebooking
from flightops.session import new_folder
from flightops.sources.tables import FLIGHT_COLUMNS, require_columns, scan_limit, scan_table, table_from_folder

def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight table, checked for the columns the jobs need.

    ``data_dir`` is a folder of tables or, without any slash, the name of a catalog table.
    """
    if "/" not in data_dir:
        return scan_table(spark, data_dir)
    return require_columns(table_from_folder(spark, data_dir, "flights"), FLIGHT_COLUMNS, "flights")


def report_table(df: DataFrame) -> None:
    """Print the table's column names and types (metadata), its row count and the columns that
    have nulls among cancelled flights; the counts come from one aggregate pass."""
    rows, nulls = profiling.table_report(df)
    print(f"flights: {rows} rows")
    for f in df.schema.fields:
        print(f"  {f.name} {f.dataType.simpleString()}")
    for name, count in nulls.items():
        if count > 0:
            print(f"  null among cancelled flights: {name} ({count})")


def run_explore_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates by carrier, year, ISO week and merged route, and cancelled counts per directed
    route, as one (report, key) table; the table's schema, size and unusable columns are printed."""
    df = flights(spark, data_dir)
    report_table(df)
    return rates.exploration_rates(df)


def run_scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return flights(spark, data_dir)


def run_scan_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_limit(flights(spark, data_dir), 10000)


def run_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.table_summary(flights(spark, data_dir))


def run_rate_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.rate_by_carrier(flights(spark, data_dir))


def run_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.rate_by_year(flights(spark, data_dir))


def run_rate_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.rate_by_week(flights(spark, data_dir))


def run_rate_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.rate_by_route(flights(spark, data_dir))


def run_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.rate_by_month(flights(spark, data_dir))


def run_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.rate_by_hour(flights(spark, data_dir))


def run_rate_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.rate_by_origin(flights(spark, data_dir))


def run_rate_by_carrier_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.rate_by_carrier_year(flights(spark, data_dir))


def run_rate_by_carrier_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.rate_by_carrier_week(flights(spark, data_dir))


def run_rate_by_carrier_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.rate_by_carrier_month(flights(spark, data_dir))


def run_rate_by_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.rate_by_day_of_week(flights(spark, data_dir))


def run_rate_by_week_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.rate_by_week_hour(flights(spark, data_dir))


def run_storm_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport-days with at least five cancellations at five times the airport's usual rate."""
    return rates.storm_days(flights(spark, data_dir))


def run_directed_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.directed_routes(flights(spark, data_dir))


def run_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.top_routes(flights(spark, data_dir), 10)


def run_top_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    carriers = table_from_folder(spark, data_dir, "carriers")
    return rates.top_carriers(flights(spark, data_dir), carriers, 10)


def run_route_direction_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.route_direction_balance(flights(spark, data_dir))


def run_cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.cancellation_reasons(flights(spark, data_dir))


def run_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_profile(flights(spark, data_dir))


def run_unusable_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.unusable_columns(flights(spark, data_dir))


def run_null_profile_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_profile_by_class(flights(spark, data_dir))


def run_flight_quality_check(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rows per issue; the offending rows are written apart, tagged, for inspection.

    ``out/tagged`` holds every row with a row-level issue and its ``issues`` array;
    ``out/repeated`` holds each repeated row once with its number of copies.
    """
    df = flights(spark, data_dir)
    out = out or new_folder(spark, "flight-issues")
    profiling.tag_issues(df).write.mode("errorifexists").parquet(f"{out}/tagged")
    profiling.repeated_rows(df).write.mode("errorifexists").parquet(f"{out}/repeated")
    print(f"offending flight rows written to {out}")
    return profiling.issue_counts(
        spark.read.parquet(f"{out}/tagged"), spark.read.parquet(f"{out}/repeated")
    )


def run_flight_issue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight rows with at least one row-level issue, each with the list of its issues."""
    return profiling.tag_issues(flights(spark, data_dir))


def run_departure_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.departure_hours(flights(spark, data_dir))


def run_departure_hour_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.departure_hours_clock(flights(spark, data_dir))


def run_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.calendar_features(flights(spark, data_dir))


def run_lookup_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.lookup_names(
        flights(spark, data_dir),
        table_from_folder(spark, data_dir, "carriers"),
        table_from_folder(spark, data_dir, "airports"),
    )


def run_unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.unmatched_codes(
        flights(spark, data_dir),
        table_from_folder(spark, data_dir, "carriers"),
        table_from_folder(spark, data_dir, "airports"),
    )


def run_approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_routes(flights(spark, data_dir))


def run_approx_elapsed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_elapsed_quantiles(flights(spark, data_dir))


def run_delay_cause_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes of arrival delay by cause, per carrier and year."""
    return rates.delay_cause_summary(flights(spark, data_dir))


def run_adjusted_carrier_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellations per carrier against those to be expected from its airports and months."""
    return fairness.adjusted_carrier_rates(flights(spark, data_dir))


def run_rebook_cancelled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes from each cancelled flight to the next operated one on its route."""
    return rebooking.rebooking_waits(flights(spark, data_dir))

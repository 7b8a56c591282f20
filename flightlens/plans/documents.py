"""Document jobs: reports turned into search-index documents and exported in bulk form.

Exports land under ``<shared root>/flightlens/exports/<index>``.  Bulk
exports append (documents have no id); snapshot exports publish a new
version with fixed ids, so a rerun replaces the index.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.operators import delays, documents, traffic
from flightlens.plans.common import SEASON_SQL, airports, flights, materialize, run_dir, shared_root, with_flights
from flightlens.sinks.documents import export_bulk, export_bulk_by, export_snapshot


def export_dir(spark: SparkSession, index: str) -> str:
    return f"{shared_root(spark)}/flightlens/exports/{index}"


def _export(spark: SparkSession, docs: DataFrame, index: str) -> DataFrame:
    """Compute the documents once, append them to the index's bulk export and return them."""
    done = materialize(docs)
    export_bulk(done, index, export_dir(spark, index))
    return done


def _route_docs(spark: SparkSession, tables_dir: str, period: str, field: str, index: str) -> DataFrame:
    """Map documents for one period, exported; the groups left off the map are written beside the export.

    Flights are counted once, and both parts are taken from the kept counts.
    """
    counts, a = materialize(traffic.route_counts(flights(spark, tables_dir), period)), airports(spark, tables_dir)
    docs = _export(spark, documents.route_period_docs(counts, a, period, field), index)
    skipped = documents.route_period_unmapped(counts, a, period)
    skipped.write.parquet(f"{run_dir(spark, index)}/unmapped_routes")
    return docs


def route_month_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route traffic per month as map documents with both airports' coordinates.

    Route-month groups whose origin or destination has no valid airport are
    written to the run folder as ``unmapped_routes``.
    """
    return _route_docs(spark, tables_dir, "month", "month", "route_month")


def route_document_updates(
    spark: SparkSession, tables_dir: str, published_at: datetime = datetime(2008, 12, 1, tzinfo=timezone.utc)
) -> DataFrame:
    """The route-month documents that are new or changed since ``published_at``, with their counts then and now.

    The changed documents are exported with both airports' coordinates and
    stable ids, so that loading them, once or again, replaces the older ones.
    """
    changed = materialize(documents.route_month_updates(flights(spark, tables_dir), airports(spark, tables_dir), published_at))
    export_snapshot(changed.drop("previous_count"), "route_month", export_dir(spark, "route_month_updates"), "id")
    return changed.select("month", "origin", "destination", "count", "previous_count")


def route_weekday_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route traffic per weekday as map documents with both airports' coordinates.

    Route-weekday groups that cannot be mapped are written to the run folder.
    """
    return _route_docs(spark, tables_dir, "day_of_week", "day", "route_weekday")


def disruption_total_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disruption totals as a snapshot index with stable ids, so a rerun replaces its documents."""
    docs = materialize(documents.disruption_total_docs(flights(spark, tables_dir)))
    export_snapshot(docs, "disruption_totals", export_dir(spark, "disruption_totals"), "id")
    return docs


def disruption_month_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly disruption counts as documents."""
    return _export(spark, documents.disruption_month_docs(flights(spark, tables_dir)), "disruption_months")


def route_diversion_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diversions per directed route as documents."""
    return _export(spark, documents.route_diversion_docs(flights(spark, tables_dir)), "route_diversions")


def route_cancellation_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellations per directed route as documents."""
    return _export(spark, documents.route_cancellation_docs(flights(spark, tables_dir)), "route_cancellations")


def season_total_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four season totals as a snapshot index whose ids are the season numbers."""
    docs = materialize(documents.season_total_docs(flights(spark, tables_dir)))
    export_snapshot(docs, "season_totals", export_dir(spark, "season_totals"), "id")
    return docs


def season_destination_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destination counts per season; each season is exported to its own index."""
    docs = materialize(documents.season_destination_docs(flights(spark, tables_dir)))
    export_bulk_by(docs, "season", export_dir(spark, "season_destinations"))
    return docs


def delay_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average non-zero arrival and departure delay per flight number as documents.

    Each kind goes to its own index (``arrival_delays``, ``departure_delays``)
    with the dashboard's field names; the returned rows are
    (kind, flight_num, average_delay) for both kinds.
    """
    f = flights(spark, tables_dir)
    out = []
    for kind, report in (
        ("arrival", delays.arrival_delay_by_flight(f)),
        ("departure", delays.departure_delay_by_flight(f)),
    ):
        docs = materialize(documents.delay_docs(report, kind))
        export_bulk(docs, f"{kind}_delays", export_dir(spark, f"{kind}_delays"))
        out.append(
            docs.select(
                F.lit(kind).alias("kind"),
                F.col("`flight-num`").alias("flight_num"),
                F.col(f"`average-{kind}-delay`").alias("average_delay"),
            )
        )
    return out[0].unionByName(out[1])


def export_bulk_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route-month documents in bulk form (action and source), appended on every run."""
    docs = materialize(documents.route_month_docs(flights(spark, tables_dir), airports(spark, tables_dir)))
    return export_bulk(docs, "route_month", export_dir(spark, "route_month_bulk"))


def export_snapshot_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season totals as an index snapshot with fixed ids; a rerun replaces it."""
    docs = materialize(documents.season_total_docs(flights(spark, tables_dir)))
    actions = export_snapshot(docs, "season_totals", export_dir(spark, "season_totals_snapshot"), "id")
    return actions.select("id", "action", "source")


_COORD = "CAST({t}.lat AS VARCHAR) || ', ' || CAST({t}.long AS VARCHAR)"


def _route_docs_sql(period: str, field: str) -> str:
    return with_flights(
        f"""
        SELECT c.flight_count AS count, c.{period} AS {field}, c.origin, c.dest AS destination,
               {_COORD.format(t='o')} AS origin_coordinates, {_COORD.format(t='d')} AS destination_coordinates
        FROM (SELECT {period}, origin, dest, count(*) AS flight_count FROM f
              WHERE {period} IS NOT NULL GROUP BY ALL) c
        JOIN a o ON o.iata = c.origin
        JOIN a d ON d.iata = c.dest
        """
    )


ROUTE_MONTH_DOCS_SQL = _route_docs_sql("month", "month")
ROUTE_WEEKDAY_DOCS_SQL = _route_docs_sql("day_of_week", "day")
ROUTE_DOCUMENT_UPDATES_SQL = with_flights(
    """
    SELECT month, origin, dest AS destination, count(*) AS count,
           nullif(count(*) FILTER (landed_at < TIMESTAMPTZ '2008-12-01 00:00:00+00'), 0) AS previous_count
    FROM f WHERE month IS NOT NULL AND origin IN (SELECT iata FROM a) AND dest IN (SELECT iata FROM a)
    GROUP BY month, origin, dest HAVING count(*) FILTER (landed_at < TIMESTAMPTZ '2008-12-01 00:00:00+00') <> count(*)
    """
)
DISRUPTION_TOTAL_DOCS_SQL = with_flights(
    """
    SELECT CAST(cancelled + 2 * diverted AS INTEGER) AS id, diverted, cancelled, count(*) AS count
    FROM f WHERE (cancelled = 1 OR diverted = 1) AND cancelled IS NOT NULL AND diverted IS NOT NULL
    GROUP BY diverted, cancelled
    """
)
DISRUPTION_MONTH_DOCS_SQL = with_flights(
    """
    SELECT diverted, cancelled, month, count(*) AS count
    FROM f WHERE (cancelled = 1 OR diverted = 1)
      AND cancelled IS NOT NULL AND diverted IS NOT NULL AND month IS NOT NULL
    GROUP BY diverted, cancelled, month
    """
)
ROUTE_DIVERSION_DOCS_SQL = with_flights(
    "SELECT origin, dest AS destination, count(*) AS count FROM f WHERE diverted = 1 GROUP BY origin, dest"
)
ROUTE_CANCELLATION_DOCS_SQL = with_flights(
    "SELECT origin, dest AS destination, count(*) AS count FROM f WHERE cancelled = 1 GROUP BY origin, dest"
)
SEASON_TOTAL_DOCS_SQL = with_flights(
    f"""
    SELECT k.id, k.season, count(f.month) AS count
    FROM (VALUES (1, 'winter'), (2, 'spring'), (3, 'summer'), (4, 'autumn')) k(id, season)
    LEFT JOIN f ON {SEASON_SQL} = k.season
    GROUP BY k.id, k.season
    """
)
DELAY_DOCS_SQL = with_flights(
    """
    SELECT 'arrival' AS kind, flight_num, avg(arr_delay) AS average_delay FROM f WHERE arr_delay <> 0 GROUP BY flight_num
    UNION ALL
    SELECT 'departure', flight_num, avg(dep_delay) FROM f WHERE dep_delay <> 0 GROUP BY flight_num
    """
)
SEASON_DESTINATION_DOCS_SQL = with_flights(
    f"""
    SELECT {SEASON_SQL} AS season, dest AS destination, count(*) AS count
    FROM f WHERE {SEASON_SQL} IS NOT NULL GROUP BY ALL
    """
)

__all__ = [
    "delay_docs",
    "disruption_month_docs",
    "disruption_total_docs",
    "export_bulk_documents",
    "export_snapshot_documents",
    "route_cancellation_docs",
    "route_diversion_docs",
    "route_month_docs",
    "route_weekday_docs",
    "season_destination_docs",
    "season_total_docs",
]

EXPORT_BULK_DOCUMENTS_SQL = with_flights(
    f"""
    SELECT 'route_month' AS index_name,
           CAST(json_object('index', json_object('_index', 'route_month')) AS VARCHAR) AS action,
           CAST(json_object('count', c.flight_count, 'month', c.month, 'origin', c.origin, 'destination', c.dest,
                            'origin_coordinates', {_COORD.format(t='o')},
                            'destination_coordinates', {_COORD.format(t='d')}) AS VARCHAR) AS source
    FROM (SELECT month, origin, dest, count(*) AS flight_count FROM f WHERE month IS NOT NULL GROUP BY ALL) c
    JOIN a o ON o.iata = c.origin
    JOIN a d ON d.iata = c.dest
    """
)
EXPORT_SNAPSHOT_DOCUMENTS_SQL = with_flights(
    f"""
    SELECT k.id,
           CAST(json_object('index', json_object('_index', 'season_totals', '_id', CAST(k.id AS VARCHAR))) AS VARCHAR)
             AS action,
           CAST(json_object('season', k.season, 'count', count(f.month)) AS VARCHAR) AS source
    FROM (VALUES (1, 'winter'), (2, 'spring'), (3, 'summer'), (4, 'autumn')) k(id, season)
    LEFT JOIN f ON {SEASON_SQL} = k.season
    GROUP BY k.id, k.season
    """
)

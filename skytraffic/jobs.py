"""Job entry points: each takes a session and a data folder and returns the
lazy result DataFrame of one analysis over the tables in that folder.

The folder holds one Parquet file per table (flight_positions, feed_polls,
flight_details, airports, airlines, airline_registry, country_continent).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytraffic.plans import (approx, connections, delays, details, encounters, enrich, holding, hotspots, landing_time,
                              model, nearest, network, polls, quality, reference, report, resample, rotations, routes, simplify,
                              snapshot, tracks, traffic)
from skytraffic.session import checkpoint_root, landed, run_folder
from skytraffic.sources import FlightSources, schemas
from skytraffic.streaming import events, feed, hourly_table, ingest, matches, merge

# Columns of the snapshot that the traffic analyses read.
TRAFFIC_COLUMNS = ("flight_id", "callsign", "airline_icao", "aircraft_code", "icao_24bit",
                   "origin_airport_iata", "destination_airport_iata", "ground_speed")
# Narrower sets for single analyses. The snapshot picks each flight's row with
# a max over a struct of the columns it carries, which column pruning cannot
# see into, so every job names the columns it reads: fewer bytes cross the
# snapshot's shuffle, the largest of every traffic job.
ORIGIN = "origin_airport_iata"
DESTINATION = ("destination_airport_iata",)
ROUTE = (ORIGIN, *DESTINATION)
AIRLINE = ("airline_icao",)
MODEL = ("aircraft_code",)


class Inputs:
    """The typed tables of one data folder, built lazily."""

    def __init__(self, spark: SparkSession, data_dir: str, lookup_dir: str | None = None):
        self.src = FlightSources(spark, data_dir, lookup_dir)

    def flights(self, columns=TRAFFIC_COLUMNS) -> DataFrame:
        """The active-flight snapshot carrying ``columns`` (and flight_id)."""
        if isinstance(columns, str):
            columns = (columns,)
        return snapshot.active_flights(self.src.flight_positions(), ("flight_id", *columns))

    def airports(self) -> DataFrame:
        return reference.load_airports(self.src.airports())

    def airlines(self) -> DataFrame:
        return reference.load_airlines(self.src.airlines())

    def registry(self) -> DataFrame:
        return reference.load_airline_registry(self.src.airline_registry())

    def geography(self) -> DataFrame:
        return reference.conformed_geography(self.src.country_continent())

    def dim(self) -> DataFrame:
        return reference.airport_dimension(self.airports(), self.geography())

    def landed_dim(self) -> DataFrame:
        """The dimension written once and read back. Spark then knows its size
        and can send it to the flights instead of shuffling them."""
        return landed(self.dim(), "airport_dimension")


# --- reference data ------------------------------------------------------------

def load_airports(spark, data_dir):
    return Inputs(spark, data_dir).airports()


def load_airlines(spark, data_dir):
    return Inputs(spark, data_dir).airlines()


def load_airline_registry(spark, data_dir):
    return Inputs(spark, data_dir).registry()


def conformed_geography(spark, data_dir):
    return Inputs(spark, data_dir).geography()


def airport_dimension(spark, data_dir):
    return Inputs(spark, data_dir).dim()


def active_flight_snapshot(spark, data_dir):
    return snapshot.active_flights(FlightSources(spark, data_dir).flight_positions())


def enriched_flights(spark, data_dir):
    i = Inputs(spark, data_dir)
    return enrich.enriched_flights(i.flights(), i.landed_dim())


# --- the ten traffic analyses ------------------------------------------------------

def busiest_airline(spark, data_dir):
    i = Inputs(spark, data_dir)
    return traffic.busiest_airline(i.flights(AIRLINE), i.airlines())


def regional_airline_leaders(spark, data_dir):
    i = Inputs(spark, data_dir)
    return traffic.regional_airline_leaders(i.flights((*AIRLINE, *ROUTE)), i.dim(), i.airlines())


def longest_route(spark, data_dir):
    i = Inputs(spark, data_dir)
    return routes.longest_route(i.flights(("callsign", *ROUTE)), i.airports())


def mean_distance_by_continent(spark, data_dir):
    i = Inputs(spark, data_dir)
    return routes.mean_distance_by_continent(i.flights(ROUTE), i.airports(), i.dim())


def top_manufacturer(spark, data_dir):
    return traffic.top_manufacturer(Inputs(spark, data_dir).flights(MODEL))


def top_model_by_continent(spark, data_dir):
    i = Inputs(spark, data_dir)
    return traffic.top_model_by_continent(i.flights((*MODEL, ORIGIN)), i.dim())


def top_model_country_pairs(spark, data_dir):
    i = Inputs(spark, data_dir)
    return traffic.top_model_country_pairs(i.flights((*AIRLINE, *MODEL)), i.airlines(), i.registry())


def top_models_by_country(spark, data_dir):
    i = Inputs(spark, data_dir)
    return traffic.top_models_by_country(i.flights((*AIRLINE, *MODEL)), i.airlines(), i.registry())


def top_destination_by_continent(spark, data_dir):
    i = Inputs(spark, data_dir)
    return traffic.top_destination_by_continent(i.flights(DESTINATION), i.dim())


def airport_imbalance_extremes(spark, data_dir):
    i = Inputs(spark, data_dir)
    return traffic.airport_imbalance_extremes(i.flights(ROUTE), i.airports())


def mean_speed_by_continent(spark, data_dir):
    i = Inputs(spark, data_dir)
    return traffic.mean_speed_by_continent(i.flights((ORIGIN, "ground_speed")), i.dim())


# --- full tables behind the answers --------------------------------------------------

def airline_flight_counts(spark, data_dir):
    i = Inputs(spark, data_dir)
    return traffic.airline_flight_counts(i.flights(AIRLINE), i.airlines())


def airline_counts_by_continent(spark, data_dir):
    i = Inputs(spark, data_dir)
    return traffic.airline_counts_by_continent(i.flights((*AIRLINE, *ROUTE)), i.dim(), i.airlines())


def continent_coverage(spark, data_dir):
    i = Inputs(spark, data_dir)
    return traffic.continent_coverage(i.flights((*AIRLINE, *ROUTE)), i.dim())


def manufacturer_counts_by_continent(spark, data_dir):
    i = Inputs(spark, data_dir)
    return traffic.manufacturer_counts_by_continent(i.flights((*MODEL, ORIGIN)), i.dim())


def model_country_counts(spark, data_dir):
    i = Inputs(spark, data_dir)
    return traffic.model_country_counts(i.flights((*AIRLINE, *MODEL)), i.airlines(), i.registry())


def busiest_airline_by_registration_country(spark, data_dir):
    i = Inputs(spark, data_dir)
    return traffic.busiest_airline_by_registration_country(i.flights(AIRLINE), i.airlines(), i.registry())


def destination_counts_by_continent(spark, data_dir):
    i = Inputs(spark, data_dir)
    return traffic.destination_counts_by_continent(i.flights(DESTINATION), i.dim())


def airport_flows(spark, data_dir):
    return traffic.airport_flows(Inputs(spark, data_dir).flights(ROUTE))


def airport_movements_rank(spark, data_dir):
    return traffic.airport_movements_rank(Inputs(spark, data_dir).flights(ROUTE))


def unmapped_countries(spark, data_dir):
    i = Inputs(spark, data_dir)
    return traffic.unmapped_countries(i.flights(ROUTE), i.airports(), i.geography())


def airline_fleet_mix(spark, data_dir):
    return traffic.airline_fleet_mix(Inputs(spark, data_dir).flights((*AIRLINE, *MODEL, "icao_24bit")))


# --- routes ------------------------------------------------------------------------

def route_distance(spark, data_dir):
    i = Inputs(spark, data_dir)
    return routes.route_distance(i.flights(ROUTE), i.airports())


def longest_route_by_continent(spark, data_dir):
    i = Inputs(spark, data_dir)
    return routes.longest_route_by_continent(i.flights(("callsign", *ROUTE)), i.airports(), i.dim())


def airline_mean_route_distance(spark, data_dir):
    i = Inputs(spark, data_dir)
    return routes.airline_mean_route_distance(i.flights((*AIRLINE, *ROUTE)), i.airports())


def route_frequency(spark, data_dir):
    return routes.route_frequency(Inputs(spark, data_dir).flights(ROUTE))


def top_routes(spark, data_dir):
    return routes.top_routes(Inputs(spark, data_dir).flights(ROUTE))


def country_pair_traffic(spark, data_dir):
    i = Inputs(spark, data_dir)
    return routes.country_pair_traffic(i.flights(ROUTE), i.airports())


def continent_pair_matrix(spark, data_dir):
    i = Inputs(spark, data_dir)
    return routes.continent_pair_matrix(i.flights(ROUTE), i.dim())


def domestic_share_by_airline(spark, data_dir):
    i = Inputs(spark, data_dir)
    return routes.domestic_share_by_airline(i.flights((*AIRLINE, *ROUTE)), i.airports())


def busiest_route_by_airline(spark, data_dir):
    return routes.busiest_route_by_airline(Inputs(spark, data_dir).flights((*AIRLINE, *ROUTE)))


def airline_continent_reach(spark, data_dir):
    i = Inputs(spark, data_dir)
    return routes.airline_continent_reach(i.flights((*AIRLINE, *ROUTE)), i.dim())


def altitude_bands_by_continent(spark, data_dir):
    i = Inputs(spark, data_dir)
    return traffic.altitude_bands_by_continent(i.flights((ORIGIN, "on_ground", "altitude")), i.dim())


# --- report ----------------------------------------------------------------------

def traffic_report_frame(spark, data_dir) -> DataFrame:
    """The report as one lazy plan (no materialization)."""
    i = Inputs(spark, data_dir)
    return report.traffic_report(i.flights(), i.airports(), i.dim(), i.airlines(), i.registry())


# --- landed tables -------------------------------------------------------------------

def typed_airports_table(spark, data_dir):
    """Write the typed airport table and return it."""
    return landed(load_airports(spark, data_dir), "airports")


def country_mapping_suggestions(spark, data_dir):
    i = Inputs(spark, data_dir)
    return reference.country_mapping_suggestions(i.src.airports(), i.geography())


def airlines_table(spark, data_dir):
    """Write the airline table and return it."""
    return landed(load_airlines(spark, data_dir), "airlines")


def airline_dimension(spark, data_dir):
    """Write the airline dimension table and return it."""
    src = FlightSources(spark, data_dir)
    return landed(reference.airline_dimension(src.airlines(), src.airline_registry()), "airline_dimension")


def airport_dimension_table(spark, data_dir):
    """Write the airport dimension table and return it."""
    return landed(airport_dimension(spark, data_dir), "airport_dimension")


def enriched_flights_table(spark, data_dir):
    """Write the enriched flight table and return it."""
    return landed(enriched_flights(spark, data_dir), "enriched_flights")


def route_distance_table(spark, data_dir):
    """Write the route distance table and return it."""
    return landed(route_distance(spark, data_dir), "route_distance")


def write_report(i: Inputs) -> DataFrame:
    """Build the snapshot and the airport tables once, run the ten analyses on
    them and write the report table. The shared inputs are written as Parquet,
    so that each analysis reads only the columns it needs."""
    flights, airports = landed(i.flights(), "snapshot"), landed(i.airports(), "airports")
    dim = landed(reference.airport_dimension(airports, i.geography()), "airport_dimension")
    frame = report.traffic_report(flights, airports, dim, i.airlines(), i.registry())
    return landed(frame, "traffic_report")


def traffic_report(spark, data_dir):
    """The ten traffic analyses on one snapshot, as one report table."""
    return write_report(Inputs(spark, data_dir))


# --- feed quality ------------------------------------------------------------------

def feed_quality_profile(spark, data_dir):
    return quality.feed_quality_profile(FlightSources(spark, data_dir).flight_positions())


def duplicate_observations(spark, data_dir):
    return quality.duplicate_observations(FlightSources(spark, data_dir).flight_positions())


def unknown_airport_codes(spark, data_dir):
    src = FlightSources(spark, data_dir)
    return quality.unknown_airport_codes(src.flight_positions(), src.airports())


def unlisted_airline_codes(spark, data_dir):
    src = FlightSources(spark, data_dir)
    return quality.unlisted_airline_codes(src.flight_positions(), src.airlines(), src.airline_registry())


def registry_conflicts(spark, data_dir):
    return quality.registry_conflicts(FlightSources(spark, data_dir).airline_registry())


def airport_code_conflicts(spark, data_dir):
    return quality.airport_code_conflicts(FlightSources(spark, data_dir).airports())


def poll_row_counts(spark, data_dir):
    src = FlightSources(spark, data_dir)
    return quality.poll_row_counts(src.feed_polls(), src.flight_positions())


def ingest_lag_by_hour(spark, data_dir):
    return quality.ingest_lag_by_hour(FlightSources(spark, data_dir).flight_positions())


def poll_gaps(spark, data_dir):
    return polls.poll_gaps(FlightSources(spark, data_dir).feed_polls())


# --- tracks --------------------------------------------------------------------------

def position_jumps(spark, data_dir):
    return tracks.position_jumps(FlightSources(spark, data_dir).flight_positions())


def stale_positions(spark, data_dir):
    return tracks.stale_positions(FlightSources(spark, data_dir).flight_positions())


def flight_legs(spark, data_dir):
    return tracks.flight_legs(FlightSources(spark, data_dir).flight_positions())


def flight_legs_table(spark, data_dir):
    """Write the flight summary table and return it."""
    return landed(flight_legs(spark, data_dir), "flight_legs")


def takeoff_landing_events(spark, data_dir):
    return tracks.takeoff_landing_events(FlightSources(spark, data_dir).flight_positions())


def aircraft_turnarounds(spark, data_dir):
    return tracks.aircraft_turnarounds(FlightSources(spark, data_dir).flight_positions())


def flight_plan_history(spark, data_dir):
    """Write the history of flight plans and return it."""
    return landed(tracks.flight_plan_history(FlightSources(spark, data_dir).flight_positions()), "flight_plan_history")


def airport_hourly_movements(spark, data_dir):
    return tracks.airport_hourly_movements(FlightSources(spark, data_dir).flight_positions())


def track_distance_flown(spark, data_dir):
    return tracks.track_distance_flown(FlightSources(spark, data_dir).flight_positions())


def resampled_tracks(spark, data_dir):
    return resample.resampled_tracks(FlightSources(spark, data_dir).flight_positions())


def aircraft_proximity_pairs(spark, data_dir):
    return encounters.aircraft_proximity_pairs(FlightSources(spark, data_dir).flight_positions())


def aircraft_utilization(spark, data_dir):
    return tracks.aircraft_utilization(FlightSources(spark, data_dir).flight_positions())


def frequent_rotations(spark, data_dir):
    """Airport sequences that at least two airframes fly."""
    return rotations.frequent_rotations(rotations.airport_stops(FlightSources(spark, data_dir).flight_positions()))


def simplified_tracks(spark, data_dir):
    """The fewest points of every arrival track that keep it within 500 metres."""
    return simplify.simplified_tracks(details.latest_details(FlightSources(spark, data_dir).flight_tracks(), ("trail",)))


def traffic_hotspots(spark, data_dir):
    """Areas where airborne traffic concentrates."""
    return hotspots.traffic_hotspots(FlightSources(spark, data_dir).flight_positions())


def squawk_alerts(spark, data_dir):
    return tracks.squawk_alerts(FlightSources(spark, data_dir).flight_positions())


def airborne_count_per_poll(spark, data_dir):
    return tracks.airborne_count_per_poll(FlightSources(spark, data_dir).flight_positions())


def busiest_airline_per_poll(spark, data_dir):
    i = Inputs(spark, data_dir)
    return tracks.busiest_airline_per_poll(i.src.flight_positions(), i.airlines())


def hourly_active_flights_by_continent(spark, data_dir):
    i = Inputs(spark, data_dir)
    return tracks.hourly_active_flights_by_continent(i.src.flight_positions(), i.landed_dim())


def callsign_collisions(spark, data_dir):
    return tracks.callsign_collisions(FlightSources(spark, data_dir).flight_positions())


# --- fetched details -------------------------------------------------------------------

def latest_flight_details(spark, data_dir):
    return details.latest_details(FlightSources(spark, data_dir).flight_details())


def _details(spark, data_dir, *columns) -> DataFrame:
    return details.latest_details(FlightSources(spark, data_dir).flight_details(), columns)


def latest_flight_details_table(spark, data_dir):
    """Write the latest-details table and return it."""
    return landed(latest_flight_details(spark, data_dir), "latest_flight_details")


def trail_points(spark, data_dir):
    return details.trail_points(latest_flight_details(spark, data_dir))


def departure_delay_by_airline(spark, data_dir):
    i = Inputs(spark, data_dir)
    return details.departure_delay_by_airline(_details(spark, data_dir, "real_departure", "scheduled_departure"), i.flights(AIRLINE))


def arrival_delay_by_origin(spark, data_dir):
    return details.arrival_delay_by_origin(_details(spark, data_dir, "origin_iata", "real_arrival", "scheduled_arrival"))


def one_stop_connections(spark, data_dir):
    latest = _details(spark, data_dir, "origin_iata", "destination_iata", "scheduled_departure", "scheduled_arrival")
    return connections.one_stop_connections(connections.scheduled_legs(latest))


def earliest_arrivals(spark, data_dir):
    """Soonest scheduled arrival at every airport from the busiest one."""
    latest = _details(spark, data_dir, "origin_iata", "destination_iata", "scheduled_departure", "scheduled_arrival")
    return connections.earliest_arrivals(connections.scheduled_legs(latest))


def delay_chains(spark, data_dir):
    return delays.delay_chains(_details(spark, data_dir, "registration", "scheduled_departure", "real_departure"))


def manufacturer_from_details(spark, data_dir):
    return details.manufacturer_from_details(_details(spark, data_dir, "aircraft_model", "aircraft_code"))


def manufacturer_share_from_details(spark, data_dir):
    i = Inputs(spark, data_dir)
    return details.manufacturer_share_from_details(_details(spark, data_dir, "aircraft_model", "aircraft_code"), i.flights(MODEL))


def details_coverage_by_airline(spark, data_dir):
    i = Inputs(spark, data_dir)
    return details.details_coverage_by_airline(i.src.flight_details(), i.flights(AIRLINE))


def route_mismatches(spark, data_dir):
    i = Inputs(spark, data_dir)
    return details.route_mismatches(_details(spark, data_dir, "origin_iata", "destination_iata"), i.flights(ROUTE))


# --- landing, merging ----------------------------------------------------------------------

def ingest_flight_positions(spark, data_dir):
    """Validate, quarantine and collapse the landed feed; write the clean table."""
    root = run_folder(spark, "ingest_flight_positions")
    return ingest.ingest_positions(spark, f"{data_dir.rstrip('/')}/flight_positions.parquet",
                                   f"{root}/clean", f"{root}/quarantine")


def observations_by_hour(spark, data_dir, table=None):
    """Add the feed to a table split by hour, one delivered hour after the other,
    and read it. Pass the name of an existing table to add to that."""
    if table is None:
        folder = run_folder(spark, "observations_by_hour")
        table = folder.rsplit("/", 1)[1].replace("-", "_")
        hourly_table.create_table(spark, table, folder)
    hourly_table.add_by_hour(FlightSources(spark, data_dir).flight_positions(), table)
    return hourly_table.read_table(spark, table)


def merge_flight_state(spark, data_dir, table=None):
    """Upsert all observations into the flight state table, some hours at a
    time, and read it. Pass the folder of an existing table to go on with it."""
    table = table or run_folder(spark, "flight_state")
    positions = FlightSources(spark, data_dir).flight_positions()
    merge.merge_table(positions, table, ["flight_id"], snapshot.CURRENT_ORDER, time="ingested_at")
    return merge.read_merged(spark, table).select(*schemas.POSITION_COLUMNS)


def merge_flight_details(spark, data_dir, table=None):
    """Upsert all fetched details into the latest-details table, some hours at a
    time, and read it. Pass the folder of an existing table to go on with it."""
    table = table or run_folder(spark, "flight_details_state")
    merge.merge_table(FlightSources(spark, data_dir).flight_details(), table, ["flight_id"], ["fetched_at"], time="fetched_at")
    return merge.read_merged(spark, table).select(*schemas.DETAIL_COLUMNS)


# --- streams ---------------------------------------------------------------------------------
# Each job consumes the feed files that have landed so far and reads its table.
# A continuous run calls the functions of skytraffic.streaming.feed with its own
# folders and trigger.

def _landed_files(data_dir) -> str:
    return f"{data_dir.rstrip('/')}/flight_positions.parquet*"


def stream_flight_positions(spark, data_dir):
    """Continuous ingest: the clean table after all landed files."""
    root = run_folder(spark, "stream_flight_positions")
    feed.run(feed.start_ingest(spark, _landed_files(data_dir), f"{root}/clean", f"{root}/quarantine", f"{root}/checkpoint",
                               feed.CATCH_UP_BYTES))
    return feed.read_clean(spark, f"{root}/clean")


def stream_active_flights(spark, data_dir):
    """The current row of every flight, kept by a stream."""
    root = run_folder(spark, "stream_active_flights")
    feed.run(feed.start_active_flights(spark, _landed_files(data_dir), f"{root}/state", f"{root}/checkpoint", feed.CATCH_UP_BYTES))
    return feed.read_active_flights(spark, f"{root}/state")


# The next three forget old windows and flights, so they get the feed in the
# order in which it was ingested: the table's own files can each span any time.

def stream_hourly_airline_counts(spark, data_dir):
    """Distinct flights per hour and airline, counted by a stream."""
    root = run_folder(spark, "stream_hourly_airline_counts")
    feed.consume_in_order([(FlightSources(spark, data_dir).flight_positions(), "ingested_at", f"{root}/landing")],
                          lambda: feed.start_hourly_airline_counts(spark, f"{root}/landing", f"{root}/out", f"{root}/checkpoint", None))
    return feed.read_hourly_airline_counts(spark, f"{root}/out")


def stream_airborne_by_continent(spark, data_dir):
    """Airborne flights per continent in sliding hours, counted by a stream."""
    root, dim = run_folder(spark, "stream_airborne_by_continent"), Inputs(spark, data_dir).landed_dim()
    feed.consume_in_order([(FlightSources(spark, data_dir).flight_positions(), "ingested_at", f"{root}/landing")],
                          lambda: feed.start_airborne_by_continent(spark, f"{root}/landing", dim, f"{root}/out", f"{root}/checkpoint", None))
    return feed.read_airborne_by_continent(spark, f"{root}/out")


def live_takeoffs_landings(spark, data_dir):
    """Take-offs and landings as the stream emits them while the feed arrives."""
    root, positions = run_folder(spark, "live_takeoffs_landings"), FlightSources(spark, data_dir).flight_positions()

    def start():
        return events.start_events(spark, f"{root}/landing", f"{root}/out", f"{root}/checkpoint", None)

    feed.consume_in_order([(positions, "ingested_at", f"{root}/landing")], start)
    events.end_feed(positions, f"{root}/landing")
    feed.run(start())
    return events.read_events(spark, f"{root}/out")


def stream_details_match(spark, data_dir):
    """Position reports with the details fetched around them, matched by a stream."""
    root, src = run_folder(spark, "stream_details_match"), FlightSources(spark, data_dir)
    reports, fetches = f"{root}/reports", f"{root}/fetches"
    feed.consume_in_order([(src.flight_positions(), "ingested_at", reports), (src.flight_details(), "fetched_at", fetches)],
                          lambda: matches.start_matches(spark, reports, fetches, f"{root}/out", f"{root}/checkpoint", None))
    return matches.read_matches(spark, f"{root}/out")


def stream_emergency_alerts(spark, data_dir):
    """One alert per flight and emergency code."""
    root = run_folder(spark, "stream_emergency_alerts")
    feed.run(feed.start_emergency_alerts(spark, _landed_files(data_dir), f"{root}/out", f"{root}/checkpoint", feed.CATCH_UP_BYTES))
    return feed.read_emergency_alerts(spark, f"{root}/out")


def stream_aircraft_sessions(spark, data_dir):
    """Activity sessions of every airframe, kept by a stream."""
    root = run_folder(spark, "stream_aircraft_sessions")
    feed.run(feed.start_aircraft_sessions(spark, _landed_files(data_dir), f"{root}/out", f"{root}/checkpoint", feed.CATCH_UP_BYTES))
    return feed.read_aircraft_sessions(spark, f"{root}/out")


# --- estimates -------------------------------------------------------------------------

def approx_distinct_aircraft_by_airline(spark, data_dir):
    return approx.approx_distinct_aircraft_by_airline(FlightSources(spark, data_dir).flight_positions())


def daily_aircraft_estimate(spark, data_dir, table=None):
    """Store a summary of each hour's airframes and estimate every span of hours
    from the stored ones. Pass the folder of an existing table to add to it."""
    table = table or run_folder(spark, "aircraft_summaries")
    approx.aircraft_summaries(FlightSources(spark, data_dir).flight_positions()).write.mode("append").parquet(table)
    return approx.aircraft_by_span(spark.read.parquet(table))


def approx_speed_quantiles_by_continent(spark, data_dir):
    i = Inputs(spark, data_dir)
    flights = i.flights(("flight_id", "origin_airport_iata", "on_ground", "ground_speed"))
    return approx.approx_speed_quantiles_by_continent(flights, i.landed_dim())


def approx_heavy_routes(spark, data_dir):
    return approx.approx_heavy_routes(Inputs(spark, data_dir).flights(ROUTE))


def sampled_airline_share(spark, data_dir):
    return approx.sampled_airline_share(Inputs(spark, data_dir).flights(AIRLINE))


# --- route network ---------------------------------------------------------------------

def route_network_pagerank(spark, data_dir):
    checkpoint_root(spark)
    return network.pagerank(network.route_edges(Inputs(spark, data_dir).flights(ROUTE)))


def route_network_components(spark, data_dir):
    checkpoint_root(spark)
    return network.connected_components(network.route_edges(Inputs(spark, data_dir).flights(ROUTE)))


def hops_from_hub(spark, data_dir):
    checkpoint_root(spark)
    return network.hops_from_hub(network.route_edges(Inputs(spark, data_dir).flights(ROUTE)))


def infer_event_airports(spark, data_dir):
    """Nearest listed airport to every detected take-off and landing."""
    i = Inputs(spark, data_dir)
    checkpoint_root(spark)
    events = tracks.takeoff_landing_events(i.src.flight_positions()).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    found = nearest.nearest_airport(events, i.airports(), ["flight_id", "poll_id", "event"])
    return found.select("flight_id", "poll_id", "event", "iata", "distance_m")


# --- learning ----------------------------------------------------------------------------

def arrival_delay_model(spark, data_dir):
    """Predicted arrival delays of labelled flights (trained on the rest)."""
    i = Inputs(spark, data_dir)
    checkpoint_root(spark)
    return model.arrival_delay_model(_details(
        spark, data_dir, "real_arrival", "scheduled_arrival", "scheduled_departure", "origin_iata",
        "destination_iata"), i.flights((*AIRLINE, *MODEL)))


def arrival_delay_model_error(spark, data_dir):
    """Held-out mean absolute error of the delay model, next to that of
    predicting the training rows' mean delay: the model's acceptance check."""
    return model.held_out_error(arrival_delay_model(spark, data_dir))


def time_to_landing_model(spark, data_dir):
    """Predicted minutes to landing of airborne observations (trained on the
    flights that are not held out)."""
    i = Inputs(spark, data_dir)
    rows = landing_time.airborne_before_landing(i.src.flight_positions(), i.airports())
    return landing_time.time_to_landing_model(landed(rows, "time_to_landing"))


def time_to_landing_error(spark, data_dir):
    """Held-out error of the landing-time model next to distance over speed."""
    return landing_time.time_to_landing_error(time_to_landing_model(spark, data_dir))


def holding_detection(spark, data_dir):
    """Flights turning full circuits near their destination."""
    i = Inputs(spark, data_dir)
    latest = details.latest_details(i.src.flight_tracks(), ("destination_iata", "trail"))
    return holding.holding_detection(details.trail_points(latest), latest, i.flights(DESTINATION),
                                     i.airports())

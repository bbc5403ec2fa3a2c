"""Traffic analyses over the active-flight snapshot.

Each analysis chooses a population of flights, attaches airports (and their
continents) in the roles it needs, counts and ranks. Flights are first
aggregated by the codes the analysis needs; only those per-code counts meet
the dimension joins, so the joins see at most one row per code combination,
however many flights there are. Every matching dimension row counts: a code
listed twice counts the flight twice, as the source tables say it should.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytraffic.functions.codes import all_known, known, manufacturer, present
from skytraffic.operators.ranking import asc, desc, top_k
from skytraffic.plans.reference import REPORTED_CONTINENTS, continents_frame, reported

ORIGIN, DEST = "origin_airport_iata", "destination_airport_iata"


def _count(df: DataFrame, *keys: str, name: str = "n_flights") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _airline_names(airlines: DataFrame) -> DataFrame:
    return airlines.select(F.col("icao").alias("airline_icao"), F.col("name").alias("airline_name"))


def _listed(counts: DataFrame, airlines: DataFrame, key: str = "airline_icao") -> DataFrame:
    """Add ``listed``: some airlines row has ICAO exactly equal to the code."""
    codes = airlines.select(F.col("icao").alias("__listed_icao")).where(
        F.col("__listed_icao").isNotNull()).distinct()
    joined = counts.join(codes, counts[key] == codes["__listed_icao"], "left")
    return joined.withColumn("listed", F.col("__listed_icao").isNotNull()).drop("__listed_icao")


def _role_dim(dim: DataFrame, role: str, columns: Sequence[str], continents=REPORTED_CONTINENTS,
              only_reported: bool = True) -> DataFrame:
    """Airport-dimension rows for one role; optionally only reported continents."""
    rows = dim.where(reported("continent", continents)) if only_reported else dim
    return rows.select(F.col("iata").alias(f"__{role}_iata"),
                       *[F.col(c).alias(f"{role}_{c}") for c in columns])


def _join_role(df: DataFrame, dim: DataFrame, code: str, role: str) -> DataFrame:
    return df.join(dim, df[code] == dim[f"__{role}_iata"]).drop(f"__{role}_iata")


# --- airlines ----------------------------------------------------------------

def airline_flight_counts(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Flights per known airline code, with whether the airline list has it."""
    counts = _count(flights.where(known("airline_icao")), "airline_icao")
    return _listed(counts, airlines).select("airline_icao", "n_flights", "listed")


def busiest_airline(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """The listed airline with the most active flights (one row, or none)."""
    counts = _count(flights.where(known("airline_icao")), "airline_icao")
    named = counts.join(_airline_names(airlines), "airline_icao")
    best = top_k(named, [desc("n_flights"), asc("airline_icao"), asc("airline_name")], 1)
    return best.select("airline_icao", "airline_name", "n_flights")


def regional_counts(flights: DataFrame, dim: DataFrame,
                    continents: Sequence[str] = REPORTED_CONTINENTS) -> DataFrame:
    """Regional flights per (continent, airline_icao): both airports' continents
    are equal and reported; every airport/lookup row combination counts."""
    routes = _count(flights.where(all_known("airline_icao", ORIGIN, DEST)),
                    "airline_icao", ORIGIN, DEST, name="__n")
    o = _role_dim(dim, "o", ["continent"], continents)
    d = _role_dim(dim, "d", ["continent"], continents)
    joined = _join_role(_join_role(routes, o, ORIGIN, "o"), d, DEST, "d")
    regional = joined.where(F.col("o_continent") == F.col("d_continent"))
    return regional.groupBy(F.col("o_continent").alias("continent"), "airline_icao").agg(
        F.sum("__n").alias("n_flights"))


def airline_counts_by_continent(flights: DataFrame, dim: DataFrame, airlines: DataFrame) -> DataFrame:
    """Regional flights of every airline code per continent, listed or not."""
    counts = regional_counts(flights, dim)
    return _listed(counts, airlines).select("continent", "airline_icao", "n_flights", "listed")


def regional_airline_leaders(flights: DataFrame, dim: DataFrame, airlines: DataFrame,
                             continents: Sequence[str] = REPORTED_CONTINENTS) -> DataFrame:
    """Per continent, the listed airline with the most regional flights.

    Always one row per continent; NULL, NULL, 0 where no listed airline flies
    a regional route there.
    """
    named = regional_counts(flights, dim, continents).join(_airline_names(airlines), "airline_icao")
    best = top_k(named, [desc("n_flights"), asc("airline_icao"), asc("airline_name")], 1,
                 per=["continent"])
    frame = continents_frame(flights.sparkSession, continents)
    out = frame.join(best, "continent", "left")
    return out.select("continent", "airline_icao", "airline_name",
                      F.coalesce(F.col("n_flights"), F.lit(0)).cast("bigint").alias("n_flights"))


def continent_coverage(flights: DataFrame, dim: DataFrame,
                       continents: Sequence[str] = REPORTED_CONTINENTS) -> DataFrame:
    """Whether each reported continent has regional traffic, and how much."""
    totals = regional_counts(flights, dim, continents).groupBy("continent").agg(
        F.sum("n_flights").alias("__n"))
    frame = continents_frame(flights.sparkSession, continents)
    n = F.coalesce(F.col("__n"), F.lit(0)).cast("bigint")
    return frame.join(totals, "continent", "left").select(
        "continent", n.alias("n_regional"), (n > 0).alias("has_regional"))


# --- aircraft ----------------------------------------------------------------

def top_manufacturer(flights: DataFrame) -> DataFrame:
    """Airbus or Boeing, whichever has more flights; ties go to Airbus."""
    typed = flights.where(known("aircraft_code")).select(
        manufacturer("aircraft_code").alias("manufacturer")).where(F.col("manufacturer").isNotNull())
    counts = _count(typed, "manufacturer")
    return top_k(counts, [desc("n_flights"), asc("manufacturer")], 1).select(
        "manufacturer", "n_flights")


def _origin_counts(flights: DataFrame, dim: DataFrame, keys: Sequence[str],
                   continents=REPORTED_CONTINENTS) -> DataFrame:
    """Flights with a known origin, counted per origin continent and ``keys``."""
    per_code = _count(flights.where(known(ORIGIN)), ORIGIN, *keys, name="__n")
    joined = _join_role(per_code, _role_dim(dim, "o", ["continent"], continents), ORIGIN, "o")
    return joined.groupBy(F.col("o_continent").alias("continent"), *keys).agg(
        F.sum("__n").alias("n_flights"))


def manufacturer_counts_by_continent(flights: DataFrame, dim: DataFrame) -> DataFrame:
    """Airbus and Boeing flights per origin continent."""
    typed = flights.where(known("aircraft_code")).withColumn(
        "manufacturer", manufacturer("aircraft_code")).where(F.col("manufacturer").isNotNull())
    return _origin_counts(typed, dim, ["manufacturer"]).select(
        "continent", "manufacturer", "n_flights")


def top_model_by_continent(flights: DataFrame, dim: DataFrame) -> DataFrame:
    """Per origin continent, the most frequent aircraft code ('' is a code)."""
    counts = _origin_counts(flights.where(known("aircraft_code")), dim, ["aircraft_code"])
    best = top_k(counts, [desc("n_flights"), asc("aircraft_code")], 1, per=["continent"])
    return best.select("continent", "aircraft_code", "n_flights")


def registration_pairs(airlines: DataFrame, registry: DataFrame) -> DataFrame:
    """Every airlines row joined to every usable registry row of its ICAO code:
    (icao, country). Not a semi-join: each pair counts."""
    listed = airlines.select(F.col("icao").alias("__pair_icao"))
    regs = registry.select("icao", "country")
    pairs = listed.join(regs, listed["__pair_icao"] == regs["icao"])
    return pairs.select("icao", "country")


def _counts_by_registration(flights: DataFrame, airlines: DataFrame, registry: DataFrame,
                            keys: Sequence[str]) -> DataFrame:
    per_code = _count(flights, "airline_icao", *keys, name="__n")
    pairs = registration_pairs(airlines, registry)
    joined = per_code.join(pairs, per_code["airline_icao"] == pairs["icao"])
    return joined.groupBy("country", *keys).agg(F.sum("__n").alias("n_flights"))


def model_country_counts(flights: DataFrame, airlines: DataFrame, registry: DataFrame) -> DataFrame:
    """Flights per (aircraft code, airline registration country); NULL country
    is a group."""
    pop = flights.where(all_known("airline_icao", "aircraft_code"))
    counts = _counts_by_registration(pop, airlines, registry, ["aircraft_code"])
    return counts.select("aircraft_code", "country", "n_flights")


def top_model_country_pairs(flights: DataFrame, airlines: DataFrame, registry: DataFrame) -> DataFrame:
    """The three largest (aircraft code, registration country) pairs overall."""
    counts = model_country_counts(flights, airlines, registry)
    top = top_k(counts, [desc("n_flights"), asc("aircraft_code"), asc("country")], 3,
                rank_col="rank")
    return top.select("rank", "aircraft_code", "country", "n_flights")


def top_models_by_country(flights: DataFrame, airlines: DataFrame, registry: DataFrame) -> DataFrame:
    """Up to three aircraft codes per registration country, ranked."""
    counts = model_country_counts(flights, airlines, registry)
    top = top_k(counts, [desc("n_flights"), asc("aircraft_code")], 3, per=["country"],
                rank_col="rank")
    return top.select("country", "rank", "aircraft_code", "n_flights")


def busiest_airline_by_registration_country(flights: DataFrame, airlines: DataFrame,
                                            registry: DataFrame) -> DataFrame:
    """Per registration country, the airline code with the most flights."""
    per = _count(flights.where(known("airline_icao")), "airline_icao", name="__n")
    pairs = registration_pairs(airlines, registry)
    joined = per.join(pairs, per["airline_icao"] == pairs["icao"])
    totals = joined.groupBy("country", "airline_icao").agg(F.sum("__n").alias("n_flights"))
    best = top_k(totals, [desc("n_flights"), asc("airline_icao")], 1, per=["country"])
    return best.select("country", "airline_icao", "n_flights")


def airline_fleet_mix(flights: DataFrame) -> DataFrame:
    """Per airline, each aircraft code's flights, airframes and share."""
    pop = flights.where(all_known("airline_icao", "aircraft_code"))
    frame = F.when(present("icao_24bit"), F.col("icao_24bit"))
    mix = pop.groupBy("airline_icao", "aircraft_code").agg(
        F.count(F.lit(1)).alias("n_flights"), F.count_distinct(frame).alias("n_aircraft"))
    total = F.sum("n_flights").over(Window.partitionBy("airline_icao"))
    return mix.select("airline_icao", "aircraft_code", "n_flights", "n_aircraft",
                      (F.col("n_flights") / total).alias("share"))


# --- airports ----------------------------------------------------------------

def destination_counts_by_continent(flights: DataFrame, dim: DataFrame) -> DataFrame:
    """Flights per (destination continent, airport name); shared names merge."""
    per_code = _count(flights.where(known(DEST)), DEST, name="__n")
    d = _role_dim(dim, "d", ["continent", "name"])
    joined = _join_role(per_code, d, DEST, "d")
    return joined.groupBy(F.col("d_continent").alias("continent"),
                          F.col("d_name").alias("airport_name")).agg(F.sum("__n").alias("n_flights"))


def top_destination_by_continent(flights: DataFrame, dim: DataFrame) -> DataFrame:
    """Per continent, the destination airport name with the most flights."""
    counts = destination_counts_by_continent(flights, dim)
    best = top_k(counts, [desc("n_flights"), asc("airport_name")], 1, per=["continent"])
    return best.select("continent", "airport_name", "n_flights")


def airport_flows(flights: DataFrame) -> DataFrame:
    """Inbound, outbound and net flights of every known airport code, from one
    pass over the flights (each flight contributes one row per known role)."""
    ends = flights.select(F.inline(F.array(
        F.struct(F.lit(True).alias("inbound"), F.col(DEST).alias("iata")),
        F.struct(F.lit(False).alias("inbound"), F.col(ORIGIN).alias("iata")))))
    flows = ends.where(known("iata")).groupBy("iata").agg(
        F.count_if(F.col("inbound")).alias("inbound"),
        F.count_if(~F.col("inbound")).alias("outbound"))
    return flows.select("iata", "inbound", "outbound",
                        (F.col("inbound") - F.col("outbound")).alias("net_inbound"))


def airport_imbalance_extremes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """The airports with the greatest and the smallest inbound minus outbound,
    among codes with both arrivals and departures and listed in airports."""
    flows = airport_flows(flights).where((F.col("inbound") > 0) & (F.col("outbound") > 0))
    names = airports.select(F.col("iata").alias("__a_iata"), F.col("name").alias("airport_name"))
    named = flows.join(names, flows["iata"] == names["__a_iata"]).drop("__a_iata")
    cols = ["iata", "airport_name", "inbound", "outbound", "net_inbound"]
    most = top_k(named, [desc("net_inbound"), asc("iata"), asc("airport_name")], 1)
    least = top_k(named, [asc("net_inbound"), asc("iata"), asc("airport_name")], 1)
    return most.select(F.lit("max").alias("extreme"), *cols).unionByName(
        least.select(F.lit("min").alias("extreme"), *cols))


def airport_movements_rank(flights: DataFrame, k: int = 20) -> DataFrame:
    """The k airport codes with the most departures plus arrivals."""
    flows = airport_flows(flights).select(
        "iata", (F.col("inbound") + F.col("outbound")).alias("movements"),
        F.col("outbound").alias("departures"), F.col("inbound").alias("arrivals"))
    top = top_k(flows, [desc("movements"), asc("iata")], k, rank_col="rank")
    return top.select("rank", "iata", "movements", "departures", "arrivals")


def unmapped_countries(flights: DataFrame, airports: DataFrame, geography: DataFrame) -> DataFrame:
    """Airport countries (NULL included) of active flights with no continent in
    the lookup, per role, with the flight-and-airport combinations lost."""
    geo = geography.select(F.col("country").alias("__geo_country")).where(
        F.col("__geo_country").isNotNull()).distinct()
    lost = airports.join(geo, airports["country"] == geo["__geo_country"], "left_anti")
    lost = lost.select(F.col("iata").alias("__u_iata"), "country")
    parts = []
    for role, code in (("origin", ORIGIN), ("destination", DEST)):
        per_code = _count(flights.where(known(code)), code, name="__n")
        joined = per_code.join(lost, per_code[code] == lost["__u_iata"])
        parts.append(joined.groupBy("country").agg(F.sum("__n").alias("n_flights"))
                     .select(F.lit(role).alias("role"), "country", "n_flights"))
    return parts[0].unionByName(parts[1])


def mean_speed_by_continent(flights: DataFrame, dim: DataFrame) -> DataFrame:
    """Mean ground speed per origin continent; NULL speeds skipped, zeros kept."""
    per_code = flights.where(known(ORIGIN)).groupBy(ORIGIN).agg(
        F.sum("ground_speed").alias("__s"), F.count("ground_speed").alias("__c"))
    joined = _join_role(per_code, _role_dim(dim, "o", ["continent"]), ORIGIN, "o")
    sums = joined.groupBy(F.col("o_continent").alias("continent")).agg(
        F.sum("__s").alias("__s"), F.sum("__c").alias("__c"))
    return sums.select("continent", F.try_divide(F.col("__s").cast("double"),
                                                  F.col("__c")).alias("avg_ground_speed"))


# Width of the altitude bands, in the feed's unconverted altitude unit.
ALTITUDE_BAND = 10_000


def altitude_bands_by_continent(flights: DataFrame, dim: DataFrame, band: int = ALTITUDE_BAND,
                                continents=REPORTED_CONTINENTS) -> DataFrame:
    """Airborne active flights (on_ground = 0) with a known origin, per origin
    continent and altitude band; a band is named by its lower bound."""
    airborne = flights.where((F.col("on_ground") == 0) & known(ORIGIN) & F.col("altitude").isNotNull())
    banded = airborne.withColumn("band_floor", (F.floor(F.col("altitude") / band) * band).cast("bigint"))
    counts = _origin_counts(banded, dim, ["band_floor"], continents)
    return counts.select("continent", "band_floor", "n_flights")

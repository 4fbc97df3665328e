"""State electricity profiles and transit-agency emissions.

Profiles come from each state's energy page (see ``tessera.plans.pages``). Transit service and
fuel sheets are cleaned, joined per agency and mode, and turned into emission rates, size tiers
and awards. UPT means unlinked passenger trips.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import bucketize, first_positive_label, format_currency, format_fixed, numeric_or_zero, recode, safe_long
from tessera.operators.aggregates import exact_sum, rarest_value, ratio_of_sums, strict_sum, weighted_mean
from tessera.operators.ranking import order_categories, ordinal_small, top_k, top_k_ties
from tessera.operators.reshape import clean_names, conform_columns, select_by_pattern, union_by_name, unpivot
from tessera.plans import pages as pagedata
from tessera.plans.sqltext import trim_sql
from tessera.session import workspace
from tessera.sources.landing import land_copy
from tessera.tables import read_table

# The twelve fuel columns of the energy sheet, in priority order for naming a row's fuel.
FUEL_COLUMNS = ("bio_diesel", "bunker_fuel", "c_natural_gas", "diesel_fuel", "electric_battery",
                "electric_propulsion", "ethanol", "methonal", "gasoline", "hydrogen",
                "liquified_nat_gas", "liquified_petroleum_gas")
ELECTRIC_COLUMNS = ("electric_battery", "electric_propulsion")
# Mode codes of the energy sheet and their labels.
MODE_LABELS = {
    "HR": "Heavy Rail", "CR": "Commuter Rail", "LR": "Light Rail", "MB": "Motor Bus",
    "TB": "Trolleybus", "CB": "Cable Car", "TR": "Aerial Tramway", "VP": "Vanpool",
    "DR": "Demand Response", "MG": "Monorail / Automated Guideway", "AR": "Alaska Railroad",
}
# Emission factors per fuel: (emissions per MWh, energy per mile); other fuels score zero.
FUEL_FACTORS = {"electric_battery": (0.02, 0.15), "electric_propulsion": (0.01, 0.10)}
# Size tiers by total UPT: Small below 50,000, Medium below 500,000, Large from 500,000.
SIZE_BOUNDS = (50_000, 500_000)
SIZE_LABELS = ("Small", "Medium", "Large")
MIN_UPT = 10_000
# Car comparison: grams of CO2 per gallon, scaled by 1000, over miles per gallon.
CAR_CO2_PER_GALLON = 8.89
CAR_UNIT_SCALE = 1000
CAR_MILES_PER_GALLON = 24.2


# State profiles -------------------------------------------------------------------------------

def profile_report(profiles: DataFrame) -> DataFrame:
    """Profiles by descending CO2 rate with display text (rounding half-even)."""
    ranked = ordinal_small(profiles, [F.col("co2_mwh").desc_nulls_last(), F.col("state").asc()])
    return ranked.select(
        "rank_position", "state", format_fixed(F.col("co2_mwh"), 2).alias("co2_text"), "primary_source",
        format_currency(F.col("electricity_price_mwh"), 2).alias("price_text"),
        format_fixed(F.col("generation_mwh"), 0).alias("generation_text"))


def state_extremes(profiles: DataFrame) -> DataFrame:
    def leader(measure: str, col: str) -> DataFrame:
        best = top_k(profiles.where(F.col(col).isNotNull()), 1, [F.col(col).desc(), F.col("state").asc()])
        return best.select(F.lit(measure).alias("measure"), "state", F.col(col).alias("value"))
    return leader("most_expensive", "electricity_price_mwh").unionByName(leader("dirtiest", "co2_mwh"))


def national_intensity(profiles: DataFrame) -> DataFrame:
    return profiles.agg(weighted_mean("co2_mwh", "generation_mwh").alias("co2_mwh_weighted"),
                        F.count(F.lit(1)).alias("states"))


def rarest_source(profiles: DataFrame) -> DataFrame:
    rare = rarest_value(profiles, "primary_source", "source_count")
    return profiles.join(F.broadcast(rare), "primary_source").select(
        "state", "primary_source", "electricity_price_mwh", "source_count")


def intensity_ratio(profiles: DataFrame, a: str, b: str) -> DataFrame:
    rate = F.col("co2_mwh")
    one = profiles.agg(F.max(F.when(F.col("state") == a, rate)).alias("_a"),
                       F.max(F.when(F.col("state") == b, rate)).alias("_b"))
    return one.select(F.lit(a).alias("state_a"), F.lit(b).alias("state_b"),
                      F.try_divide(F.col("_a"), F.col("_b")).alias("ratio"))


# Service and energy sheets --------------------------------------------------------------------

def clean_energy(raw: DataFrame) -> DataFrame:
    """Fuel text to numbers (junk is 0), summed per (ntd_id, agency, mode); groups using fuel kept."""
    sums = (raw.select("ntd_id", "agency_name", F.col("mode").alias("mode_code"),
                       *[numeric_or_zero(c).alias(c) for c in FUEL_COLUMNS])
            .groupBy("ntd_id", "agency_name", "mode_code")
            .agg(*[F.sum(c).alias(c) for c in FUEL_COLUMNS]))
    total = sum((F.col(c) for c in FUEL_COLUMNS[1:]), F.col(FUEL_COLUMNS[0]))
    return (sums.where(total > 0)
            .select("ntd_id", "agency_name", "mode_code", recode("mode_code", MODE_LABELS, "Unknown").alias("mode"),
                    *FUEL_COLUMNS))


def fuel_use_by_mode(energy: DataFrame) -> DataFrame:
    """Each fuel used by each mode of ``clean_energy``, with the modes in order of all their fuel.

    ``mode_order`` is the mode's place on an axis, 1 for the one with the most fuel.
    """
    fuels = select_by_pattern(energy, "^(?!ntd_id)", numeric=True, keep=["mode"])
    long = unpivot(fuels, ["mode"], [c for c in fuels.columns if c != "mode"], "fuel", "amount")
    per = long.groupBy("mode", "fuel").agg(exact_sum("amount").alias("amount")).where(F.col("amount") > 0)
    places = order_categories(per, "mode", "amount", "sum", descending=True, name="mode_order")
    return per.join(places.select("mode", "mode_order"), "mode")


def agency_directory(service: DataFrame, energy: DataFrame) -> DataFrame:
    """Every agency that either sheet names, with the columns of both: id, name, city, state and reporter type.

    Sheets name and order their columns differently, so both are brought to one form first.
    """
    columns = {"ntd_id": "long", "agency_name": "string", "city": "string", "state": "string", "reporter_type": "string"}
    renames = {"agency": "agency_name", "max_city": "city", "max_state": "state"}
    sheets = [conform_columns(clean_names(sheet.withColumn("ntd_id", safe_long("ntd_id"))), renames, columns).select(*columns) for sheet in (service, energy)]
    known = [F.max(c).alias(c) for c in ("city", "state", "reporter_type")]
    return union_by_name(sheets).groupBy("ntd_id", "agency_name").agg(*known)


def clean_service(raw: DataFrame) -> DataFrame:
    miles = F.col("passenger_miles")
    return (raw.where((miles > 0) & ~F.isnan(miles))
            .select(safe_long("ntd_id").alias("ntd_id"), "agency", F.col("max_city").alias("city"),
                    F.col("max_state").alias("state"), F.col("unlinked_passenger_trips").alias("upt"),
                    F.col("passenger_miles").alias("miles")))


def top_ridership(service: DataFrame) -> DataFrame:
    return top_k(service.where(F.col("upt").isNotNull()), 1,
                 [F.col("upt").desc(), F.col("ntd_id").asc_nulls_last(), F.col("agency").asc_nulls_last()])


def mean_trip_length(service: DataFrame, agency_pattern: str = "Transit Authority") -> DataFrame:
    hit = service.where(F.coalesce(F.col("agency").rlike(agency_pattern), F.lit(False)))
    return hit.agg(F.count(F.lit(1)).alias("rows_matched"),
                   F.try_divide(strict_sum("miles"), strict_sum("upt")).alias("mean_trip"))


def longest_trips(service: DataFrame, city_pattern: str = "ville") -> DataFrame:
    hit = service.where(F.coalesce(F.col("city").rlike(city_pattern), F.lit(False)))
    per = hit.groupBy("agency").agg(ratio_of_sums("miles", "upt").alias("mean_trip"))
    return top_k(per.where(F.col("mean_trip").isNotNull()), 1,
                 [F.col("mean_trip").desc(), F.col("agency").asc_nulls_last()])


def fewest_miles(service: DataFrame) -> DataFrame:
    per = service.groupBy("state").agg(F.sum("miles").alias("total_miles"))
    return top_k(per, 1, [F.col("total_miles").asc_nulls_last(), F.col("state").asc_nulls_last()])


def state_coverage(service: DataFrame, states: DataFrame) -> DataFrame:
    return states.select("state", "abbreviation").join(
        service.select(F.col("state").alias("abbreviation")).where(F.col("abbreviation").isNotNull()),
        "abbreviation", "left_anti").select("state", "abbreviation")


def mode_ridership(service: DataFrame, energy: DataFrame) -> DataFrame:
    """Trips and miles per mode and state, and per state over all modes.

    Trips aren't reported by mode, so a service row counts in full under each mode that its agency
    runs, once however many fuel rows it matches; in the ``state`` rows it counts once altogether.
    """
    sums = lambda df, *keys: df.groupBy(*keys).agg(
        F.sum("services").alias("services"), F.sum("trips").alias("trips"), F.sum("miles").alias("miles"))
    per = service.groupBy("ntd_id", "agency", "state").agg(
        F.count(F.lit(1)).alias("services"), F.sum("upt").alias("trips"), F.sum("miles").alias("miles"))
    modes = energy.select("ntd_id", F.col("agency_name").alias("agency"), "mode").distinct()
    return (sums(per.join(modes, ["ntd_id", "agency"], "left"), "mode", "state").withColumn("scope", F.lit("mode"))
            .unionByName(sums(per, "state").withColumns({"scope": F.lit("state"), "mode": F.lit(None).cast("string")}))
            .select("scope", "mode", "state", "services", "trips", "miles"))


# Emissions ------------------------------------------------------------------------------------

def mode_emissions(service: DataFrame, energy: DataFrame, profiles: DataFrame | None = None) -> DataFrame:
    """Per service row and matched mode: the first fuel used and the emissions it implies.

    A row is repeated for every profile of its state. Profiles add nothing else, so they can be left out
    where no two states share an abbreviation.
    """
    e = energy.select("ntd_id", F.col("agency_name").alias("_agency"), "mode", *FUEL_COLUMNS)
    joined = service.join(e, (service["ntd_id"] == e["ntd_id"]) & (service["agency"] == e["_agency"]), "left") \
        .drop(e["ntd_id"])
    if profiles is not None:
        prof = profiles.select(F.col("abbreviation").alias("_abbr"))
        joined = joined.join(prof, joined["state"] == prof["_abbr"], "left").drop("_abbr")
    fuel = first_positive_label(FUEL_COLUMNS, "other")
    per_mwh = F.coalesce(*[F.when(F.col("fuel_type") == k, F.lit(v[0])) for k, v in FUEL_FACTORS.items()], F.lit(0.0))
    per_mile = F.coalesce(*[F.when(F.col("fuel_type") == k, F.lit(v[1])) for k, v in FUEL_FACTORS.items()], F.lit(0.0))
    return (joined.withColumn("fuel_type", fuel)
            .select("ntd_id", "agency", "state", "mode", "upt", "miles", "fuel_type",
                    per_mwh.alias("emissions_per_mwh"),
                    (per_mwh * per_mile * F.col("miles")).alias("total_emissions")))


def agency_efficiency(emissions: DataFrame, service: DataFrame | None = None) -> DataFrame:
    """Emissions per trip and per mile by (agency, state), with a size tier, above 10,000 trips.

    By default trips and miles are summed over the joined mode rows, so a service row matched
    to several modes counts once per mode. Given ``service`` (the cleaned service rows), trips and
    miles are summed over the service rows instead, each counted once.
    """
    per = emissions.groupBy("agency", "state").agg(
        F.sum("total_emissions").alias("total_emissions"), F.sum("upt").alias("total_upt"),
        F.sum("miles").alias("total_miles"))
    if service is not None:
        once = service.groupBy("agency", "state").agg(F.sum("upt").alias("total_upt"),
                                                      F.sum("miles").alias("total_miles"))
        per = per.select("agency", "state", "total_emissions").join(
            once, [per["agency"].eqNullSafe(once["agency"]), per["state"].eqNullSafe(once["state"])]) \
            .select(per["agency"], per["state"], "total_emissions", "total_upt", "total_miles")
    per = per.where(F.col("total_upt") > MIN_UPT)
    return per.select(
        "agency", "state", "total_emissions", "total_upt", "total_miles",
        F.try_divide(F.col("total_emissions"), F.col("total_upt")).alias("emissions_per_upt"),
        F.try_divide(F.col("total_emissions"), F.col("total_miles")).alias("emissions_per_mile"),
        bucketize(F.col("total_upt"), SIZE_BOUNDS, SIZE_LABELS).alias("agency_size"))


def efficiency_awards(agencies: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Lowest emissions per trip per size tier and overall, and the highest overall; ties kept.

    Every agency row is offered to the awards it can win (its tier's, and both overall ones,
    the highest as a negated key), and one grouped rank picks all winners in a single pass.
    """
    rated = agencies.where(F.col("emissions_per_upt").isNotNull())
    e = F.col("emissions_per_upt")
    offers = F.array(
        F.struct(F.concat(F.lit("lowest_"), F.lower("agency_size")).alias("award"), e.alias("key")),
        F.struct(F.lit("lowest_overall").alias("award"), e.alias("key")),
        F.struct(F.lit("highest_overall").alias("award"), (-e).alias("key")))
    candidates = rated.select("agency", "state", "emissions_per_upt", F.explode(offers).alias("o")) \
        .select("o.award", "agency", "state", "emissions_per_upt", "o.key")
    return top_k_ties(candidates.where(F.col("award").isNotNull()), 1, "key", by=["award", *by], ascending=True) \
        .select("award", "agency", "state", "emissions_per_upt")


def emissions_avoided(agencies: DataFrame, unit_scale: float = CAR_UNIT_SCALE) -> DataFrame:
    """Car emissions for the same miles minus the agency's emissions, and the leader (ties kept).

    ``unit_scale`` multiplies the per-gallon figure: 1000 by default (grams), 1 for kilograms.
    """
    car = F.col("total_miles") * CAR_CO2_PER_GALLON * unit_scale / CAR_MILES_PER_GALLON
    scored = agencies.select("agency", "state", car.alias("car_emissions"),
                             (car - F.col("total_emissions")).alias("emissions_avoided"))
    workspace(agencies.sparkSession)
    scored = scored.checkpoint()  # sums added again in another order could miss their own maximum
    best = scored.agg(F.max("emissions_avoided")).scalar()
    return scored.withColumn("is_leader", F.coalesce(F.col("emissions_avoided") == best, F.lit(False)))


def electrification(energy: DataFrame, fuel_cols: Sequence[str] = FUEL_COLUMNS) -> DataFrame:
    """Electric fuel as a percent of the fuels in ``fuel_cols`` per agency, and the leader (ties kept)."""
    electric = sum((F.col(c) for c in ELECTRIC_COLUMNS[1:]), F.col(ELECTRIC_COLUMNS[0]))
    total = sum((F.col(c) for c in fuel_cols[1:]), F.col(fuel_cols[0]))
    per = energy.groupBy("agency_name").agg(F.sum(electric).alias("electric"), F.sum(total).alias("total_fuel"))
    workspace(energy.sparkSession)
    per = per.withColumn("electric_pct", F.try_divide(100 * F.col("electric"), F.col("total_fuel"))).checkpoint()
    best = per.agg(F.max("electric_pct")).scalar()
    return per.withColumn("is_leader", F.coalesce(F.col("electric_pct") == best, F.lit(False)))


# Jobs -----------------------------------------------------------------------------------------

def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return pagedata.state_energy_profiles(read_table(spark, data_dir, "scraped_pages"),
                                          read_table(spark, data_dir, "state_codes"))


def run_state_energy_profiles(spark, data_dir):
    """Write the state profile table and the list of states without a usable page."""
    states = read_table(spark, data_dir, "state_codes")
    profiles = land_copy(_profiles(spark, data_dir), "state_energy_profiles")
    land_copy(pagedata.states_without_profile(profiles, states), "states_without_profile")
    return profiles


def run_state_profile_report(spark, data_dir):
    return profile_report(_profiles(spark, data_dir))


def run_state_extremes(spark, data_dir):
    return state_extremes(_profiles(spark, data_dir))


def run_national_intensity(spark, data_dir):
    return national_intensity(_profiles(spark, data_dir))


def run_rarest_source(spark, data_dir):
    return rarest_source(_profiles(spark, data_dir))


def _two_states(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Default comparison: the first two states of the state list in alphabetical order."""
    rows = read_table(spark, data_dir, "state_codes").select("state").orderBy("state").limit(2).collect()
    names = [r[0] for r in rows] + [None, None]
    return names[0], names[1]


def run_intensity_ratio(spark, data_dir, a: str | None = None, b: str | None = None):
    if a is None or b is None:
        a, b = _two_states(spark, data_dir)
    return intensity_ratio(_profiles(spark, data_dir), a, b)


def _energy(spark, data_dir):
    return clean_energy(read_table(spark, data_dir, "transit_energy"))


def _service(spark, data_dir):
    return clean_service(read_table(spark, data_dir, "transit_service"))


def run_clean_energy(spark, data_dir):
    return land_copy(_energy(spark, data_dir), "clean_energy")


def run_clean_service(spark, data_dir):
    return land_copy(_service(spark, data_dir), "clean_service")


def run_mode_ridership(spark, data_dir):
    return mode_ridership(_service(spark, data_dir), _energy(spark, data_dir))


def run_top_ridership(spark, data_dir):
    return top_ridership(_service(spark, data_dir))


def run_mean_trip_length(spark, data_dir):
    return mean_trip_length(_service(spark, data_dir))


def run_longest_trips(spark, data_dir):
    return longest_trips(_service(spark, data_dir))


def run_fewest_miles(spark, data_dir):
    return fewest_miles(_service(spark, data_dir))


def run_state_coverage(spark, data_dir):
    return state_coverage(_service(spark, data_dir), read_table(spark, data_dir, "state_codes"))


def run_fuel_use_by_mode(spark, data_dir):
    return fuel_use_by_mode(_energy(spark, data_dir))


def run_agency_directory(spark, data_dir):
    return agency_directory(read_table(spark, data_dir, "transit_service"), read_table(spark, data_dir, "transit_energy"))


def _emissions(spark, data_dir):
    shared = read_table(spark, data_dir, "state_codes").groupBy("abbreviation").count().where("count > 1")
    profiles = None if shared.isEmpty() else _profiles(spark, data_dir)
    return mode_emissions(_service(spark, data_dir), _energy(spark, data_dir), profiles)


def run_mode_emissions(spark, data_dir):
    return _emissions(spark, data_dir)


def run_agency_efficiency(spark, data_dir):
    return agency_efficiency(_emissions(spark, data_dir))


def run_efficiency_awards(spark, data_dir):
    return efficiency_awards(agency_efficiency(_emissions(spark, data_dir)))


def run_emissions_avoided(spark, data_dir):
    return emissions_avoided(agency_efficiency(_emissions(spark, data_dir)))


def run_electrification(spark, data_dir):
    return electrification(_energy(spark, data_dir))


# The same answers in plain SQL (DuckDB dialect) over the raw tables, for independent checks ----
# The emission statements leave out the left join to the state profiles: it matches on the
# unique state abbreviation and adds no columns, so it never changes the rows.

def _fuel_sql(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN CAST({c} AS DOUBLE) ELSE 0 END"


_FUEL_TOTAL = " + ".join(FUEL_COLUMNS)
_MODE_CASE = ("CASE mode_code " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in MODE_LABELS.items())
              + " ELSE 'Unknown' END")
_ENERGY_CTE = (
    "energy AS (SELECT ntd_id, agency_name, mode_code, " + _MODE_CASE + " AS mode, "
    + ", ".join(FUEL_COLUMNS) + " FROM (SELECT ntd_id, agency_name, mode AS mode_code, "
    + ", ".join(f"sum({_fuel_sql(c)}) AS {c}" for c in FUEL_COLUMNS)
    + " FROM transit_energy GROUP BY ntd_id, agency_name, mode) WHERE " + _FUEL_TOTAL + " > 0)")
_SERVICE_CTE = (
    f"service AS (SELECT CASE WHEN regexp_matches({trim_sql('ntd_id')}, '^[0-9]+$') "
    f"THEN TRY_CAST({trim_sql('ntd_id')} AS BIGINT) END AS ntd_id, agency, max_city AS city, "
    "max_state AS state, unlinked_passenger_trips AS upt, passenger_miles AS miles "
    "FROM transit_service WHERE passenger_miles > 0 AND NOT isnan(passenger_miles))")
_EMISSIONS_CTE = (
    "joined AS (SELECT s.ntd_id, s.agency, s.state, e.mode, s.upt, s.miles, "
    + "coalesce(" + ", ".join(f"CASE WHEN e.{c} > 0 THEN '{c}' END" for c in FUEL_COLUMNS) + ", 'other') AS fuel_type "
    "FROM service s LEFT JOIN energy e ON s.ntd_id = e.ntd_id AND s.agency = e.agency_name), "
    "emissions AS (SELECT ntd_id, agency, state, mode, upt, miles, fuel_type, "
    "CASE fuel_type WHEN 'electric_battery' THEN 0.02 WHEN 'electric_propulsion' THEN 0.01 ELSE 0 END::DOUBLE "
    "AS emissions_per_mwh, (CASE fuel_type WHEN 'electric_battery' THEN 0.02 * 0.15 "
    "WHEN 'electric_propulsion' THEN 0.01 * 0.10 ELSE 0 END)::DOUBLE * miles AS total_emissions FROM joined), "
    "agencies AS (SELECT agency, state, total_emissions, total_upt, total_miles, "
    "total_emissions / nullif(total_upt, 0) AS emissions_per_upt, "
    "total_emissions / nullif(total_miles, 0) AS emissions_per_mile, "
    "CASE WHEN total_upt < 50000 THEN 'Small' WHEN total_upt < 500000 THEN 'Medium' ELSE 'Large' END AS agency_size "
    "FROM (SELECT agency, state, sum(total_emissions) AS total_emissions, sum(upt) AS total_upt, "
    "sum(miles) AS total_miles FROM emissions GROUP BY agency, state) WHERE total_upt > 10000)")

CLEAN_ENERGY_SQL = f"WITH {_ENERGY_CTE} SELECT * FROM energy"

CLEAN_SERVICE_SQL = f"WITH {_SERVICE_CTE} SELECT * FROM service"

TOP_RIDERSHIP_SQL = (f"WITH {_SERVICE_CTE} SELECT * FROM service "
                     "ORDER BY upt DESC, ntd_id ASC NULLS LAST, agency ASC NULLS LAST LIMIT 1")

MEAN_TRIP_LENGTH_SQL = f"""WITH {_SERVICE_CTE}
SELECT count(*) AS rows_matched,
       CASE WHEN count(miles) = count(*) AND count(upt) = count(*)
            THEN coalesce(sum(miles), 0) / nullif(coalesce(sum(upt), 0), 0) END AS mean_trip
FROM service WHERE regexp_matches(agency, 'Transit Authority')"""

LONGEST_TRIPS_SQL = f"""WITH {_SERVICE_CTE}
SELECT agency, sum(miles) / nullif(sum(upt), 0) AS mean_trip FROM service
WHERE regexp_matches(city, 'ville') GROUP BY agency HAVING mean_trip IS NOT NULL
ORDER BY mean_trip DESC, agency ASC NULLS LAST LIMIT 1"""

FEWEST_MILES_SQL = f"""WITH {_SERVICE_CTE}
SELECT state, sum(miles) AS total_miles FROM service GROUP BY state
ORDER BY total_miles ASC NULLS LAST, state ASC NULLS LAST LIMIT 1"""

STATE_COVERAGE_SQL = f"""WITH {_SERVICE_CTE}
SELECT state, abbreviation FROM state_codes
WHERE abbreviation NOT IN (SELECT state FROM service WHERE state IS NOT NULL)"""

MODE_EMISSIONS_SQL = f"WITH {_ENERGY_CTE}, {_SERVICE_CTE}, {_EMISSIONS_CTE} SELECT * FROM emissions"

AGENCY_EFFICIENCY_SQL = f"WITH {_ENERGY_CTE}, {_SERVICE_CTE}, {_EMISSIONS_CTE} SELECT * FROM agencies"

EFFICIENCY_AWARDS_SQL = f"""WITH {_ENERGY_CTE}, {_SERVICE_CTE}, {_EMISSIONS_CTE},
rated AS (SELECT * FROM agencies WHERE emissions_per_upt IS NOT NULL),
offers AS (SELECT 'lowest_' || lower(agency_size) AS award, agency, state, emissions_per_upt,
                  emissions_per_upt AS k FROM rated
           UNION ALL SELECT 'lowest_overall', agency, state, emissions_per_upt, emissions_per_upt FROM rated
           UNION ALL SELECT 'highest_overall', agency, state, emissions_per_upt, -emissions_per_upt FROM rated)
SELECT award, agency, state, emissions_per_upt FROM offers
QUALIFY rank() OVER (PARTITION BY award ORDER BY k) = 1"""

EMISSIONS_AVOIDED_SQL = f"""WITH {_ENERGY_CTE}, {_SERVICE_CTE}, {_EMISSIONS_CTE},
scored AS (SELECT agency, state, total_miles * 8.89 * 1000 / 24.2 AS car_emissions,
                  total_miles * 8.89 * 1000 / 24.2 - total_emissions AS emissions_avoided FROM agencies)
SELECT *, coalesce(emissions_avoided = (SELECT max(emissions_avoided) FROM scored), false) AS is_leader
FROM scored"""

ELECTRIFICATION_SQL = f"""WITH {_ENERGY_CTE},
per AS (SELECT agency_name, sum(electric_battery + electric_propulsion) AS electric,
               sum({_FUEL_TOTAL}) AS total_fuel FROM energy GROUP BY agency_name)
SELECT *, 100 * electric / nullif(total_fuel, 0) AS electric_pct,
       coalesce(100 * electric / nullif(total_fuel, 0) =
                (SELECT max(100 * electric / nullif(total_fuel, 0)) FROM per), false) AS is_leader
FROM per"""

MODE_RIDERSHIP_SQL = f"""WITH {_ENERGY_CTE}, {_SERVICE_CTE},
numbered AS (SELECT *, row_number() OVER () AS n FROM service),
run AS (SELECT DISTINCT s.n, e.mode, s.state, s.upt, s.miles FROM numbered s
        LEFT JOIN energy e ON s.ntd_id = e.ntd_id AND s.agency = e.agency_name)
SELECT 'mode' AS scope, mode, state, count(*) AS services, sum(upt) AS trips, sum(miles) AS miles FROM run GROUP BY mode, state
UNION ALL SELECT 'state', NULL, state, count(*), sum(upt), sum(miles) FROM service GROUP BY state"""

FUEL_USE_BY_MODE_SQL = f"""WITH {_ENERGY_CTE},
used AS (UNPIVOT (SELECT mode, {", ".join(FUEL_COLUMNS)} FROM energy) ON {", ".join(FUEL_COLUMNS)} INTO NAME fuel VALUE v),
per AS (SELECT mode, fuel, sum(CAST(v AS DECIMAL(28,6)))::DOUBLE AS amount FROM used GROUP BY ALL HAVING sum(v) > 0)
SELECT mode, fuel, amount, dense_rank() OVER (ORDER BY total DESC, mode) AS mode_order
FROM (SELECT *, sum(amount) OVER (PARTITION BY mode) AS total FROM per)"""

AGENCY_DIRECTORY_SQL = """SELECT ntd_id, agency_name, max(city) AS city, max(state) AS state, max(reporter_type) AS reporter_type
FROM (SELECT TRY_CAST(trim(ntd_id) AS BIGINT) AS ntd_id, agency AS agency_name, max_city AS city, max_state AS state, NULL AS reporter_type
      FROM transit_service
      UNION ALL SELECT ntd_id, agency_name, NULL, NULL, reporter_type FROM transit_energy) GROUP BY ALL"""

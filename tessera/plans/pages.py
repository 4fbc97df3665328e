"""Fetched web pages: keep the latest good copy per key, decode their tables into cells, and pick
out the election, energy-profile and box-office tables by their headers.

Everything after decoding is a DataFrame job over the long cell table: a page's chosen table is
the smallest table index whose header cells match, columns are located by header text, and
values are typed with native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import parse_date_multi, parse_digits, parse_grouped_integer, safe_double, trim_unicode
from tessera.operators.joins import join_on_keys
from tessera.operators.ranking import latest_per_key
from tessera.sources.html_tables import html_cells, html_rows
from tessera.sources.landing import land_copy
from tessera.tables import read_table

PAGE_COLUMNS = ("topic", "page_key", "page_id", "url", "fetched_at", "html")
# Header words that mark a county-level results table.
COUNTY_HEADER = r"County|Parish|Borough|District"
# Footer rows of the box-office chart, identified by their genre cell.
CHART_FOOTERS = ("Total Gross of All Movies", "Total Tickets Sold")
# Energy profile items, lower-cased, mapped to the output fields they feed.
ENERGY_ITEMS = {
    "co2": "carbon dioxide (lbs/mwh)",
    "source": "primary energy source",
    "price": "average retail price (cents/kwh)",
    "generation": "net generation (megawatthours)",
}


def usable(pages: DataFrame) -> Column:
    return (F.col("http_status") == 200) & F.col("html").isNotNull()


def latest_pages(pages: DataFrame, topic: str | None = None) -> DataFrame:
    """Per (topic, page_key), the successful fetch with the latest ``fetched_at`` (ties: larger
    ``page_id``). Keys with only failed fetches are absent."""
    good = pages.where(usable(pages))
    if topic is not None:
        good = good.where(F.col("topic") == topic)
    return latest_per_key(good.select(*PAGE_COLUMNS), ["topic", "page_key"], ["fetched_at", "page_id"])


def decoded_rows(latest: DataFrame) -> DataFrame:
    """Table rows of the given pages, written once, so that no later filter or join decodes a page again."""
    return land_copy(html_rows(latest), "decoded_rows")


def decode_pages(pages: DataFrame, topic: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Latest good pages of every topic, or of one, and their decoded table rows, for jobs that run
    several parsers: passing the pair to each parser means that pages are decoded once."""
    latest = latest_pages(pages, topic)
    return latest, decoded_rows(latest)


def _topic_parts(pages: DataFrame, topic: str, decoded: tuple[DataFrame, DataFrame] | None):
    if decoded is None:
        latest = latest_pages(pages, topic)
        return latest, decoded_rows(latest)
    latest_all, rows_all = decoded
    latest = latest_all.where(F.col("topic") == topic)
    return latest, rows_all.join(latest.select("page_id"), "page_id", "left_semi")


def _first_pos(test) -> Column:
    """0-based position of the first cell of ``cells`` whose trimmed text passes ``test``."""
    hits = F.transform("cells", lambda c: F.coalesce(test(c["trimmed"]), F.lit(False)))
    pos = F.array_position(hits, True)
    return F.when(pos > 0, (pos - 1).cast("int"))


def _cell(pos_col: str) -> Column:
    return F.get(F.col("cells"), F.col(pos_col))["trimmed"]


def choose_tables(rows: DataFrame, key_test, columns: dict, label: bool = False,
                  first_table_only: bool = False) -> DataFrame:
    """Per page, the first table whose header rows have a cell passing ``key_test``, with the
    first column position passing each test in ``columns`` (null when absent)."""
    headers = rows.where(F.col("header_row"))
    if first_table_only:
        headers = headers.where(F.col("table_index") == 0)
    key = _first_pos(key_test)
    per_table = headers.groupBy("page_id", "table_index").agg(
        F.min(F.when(key.isNotNull(), F.struct(F.col("row_index"), key.alias("pos"),
                                               F.get(F.col("cells"), key)["trimmed"].alias("label")))).alias("_key"),
        *[F.min(_first_pos(t)).alias(name) for name, t in columns.items()])
    candidates = per_table.where(F.col("_key").isNotNull())
    picked = candidates.groupBy("page_id").agg(F.min(F.struct(
        "table_index", F.col("_key.label").alias("header_label"), *columns.keys())).alias("_t"))
    return picked.select("page_id", F.col("_t.table_index").alias("_table"),
                         *([F.col("_t.header_label").alias("header_label")] if label else []),
                         *[F.col(f"_t.{c}").alias(c) for c in columns])


def body_rows(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """Body rows (rows holding a ``td``) of each page's chosen table, with the chosen columns."""
    body = rows.where(~F.col("header_row"))
    return body.join(chosen, "page_id").where(F.col("table_index") == F.col("_table")).drop("_table")


def _lower_is(name: str):
    return lambda text: F.lower(text) == name


def _lower_has(word: str):
    return lambda text: F.lower(text).contains(word)


def _key_part(n: int) -> Column:
    return F.try_element_at(F.split(F.col("page_key"), "/"), F.lit(n + 1))


# Election results -----------------------------------------------------------------------------

def _county_parts(pages: DataFrame, decoded=None):
    latest, rows = _topic_parts(pages, "election", decoded)
    chosen = choose_tables(rows, lambda t: t.rlike(COUNTY_HEADER), {
        "_rep": lambda t: t.contains("Republican"), "_dem": lambda t: t.contains("Democratic")}, label=True)
    return latest, rows, chosen


def _election_meta(latest: DataFrame) -> DataFrame:
    return latest.select("page_id", "page_key", F.regexp_replace(_key_part(0), "_", " ").alias("state"),
                         _key_part(1).try_cast("int").alias("year"))


def county_results(pages: DataFrame, decoded=None) -> DataFrame:
    """Raw cells of each election page's first county-level table, one row per body row."""
    latest, rows, chosen = _county_parts(pages, decoded)
    body = body_rows(rows, chosen)
    numbered = body.withColumn("row_number", F.row_number().over(
        Window.partitionBy("page_id").orderBy("row_index")))
    return (numbered.join(_election_meta(latest), "page_id")
            .select("page_id", "state", "year", "header_label", F.col("row_number").cast("int"),
                    F.get(F.col("cells"), F.lit(0))["trimmed"].alias("county_cell"),
                    _cell("_rep").alias("republican_cell"), _cell("_dem").alias("democratic_cell")))


def county_table_missing(pages: DataFrame, decoded=None) -> DataFrame:
    """Election state-years whose latest pages hold no county-level table."""
    latest, _, chosen = _county_parts(pages, decoded)
    meta = _election_meta(latest)
    with_table = meta.join(chosen, "page_id", "left_semi").select("state", "year").distinct()
    return meta.select("state", "year").distinct().join(with_table, ["state", "year"], "left_anti")


# Energy profiles ------------------------------------------------------------------------------

def energy_items(pages: DataFrame, decoded=None) -> DataFrame:
    """Per energy page, (item, value, rank) rows of its first table, items lower-cased and trimmed."""
    latest, rows = _topic_parts(pages, "energy", decoded)
    chosen = choose_tables(rows, _lower_is("item"), {
        "_item": _lower_is("item"), "_value": _lower_is("value"),
        "_rank": lambda t: F.lower(t).isin("rank", "u.s. rank")}, first_table_only=True)
    body = body_rows(rows, chosen)
    return body.join(latest.select("page_id", "page_key"), "page_id").select(
        "page_id", "page_key", "row_index", F.lower(trim_unicode(_cell("_item"))).alias("item"),
        _cell("_value").alias("value"), _cell("_rank").alias("rank"))


def _number(text: Column) -> Column:
    return safe_double(F.regexp_replace(trim_unicode(text), ",", ""))


def state_energy_profiles(pages: DataFrame, states: DataFrame, decoded=None) -> DataFrame:
    """CO2 rate, primary source, price per MWh (10 × cents per kWh) and generation per state."""
    items = energy_items(pages, decoded)

    def pick(item: str, field: str) -> Column:
        return F.min(F.when(F.col("item") == item, F.struct("row_index", field)))[field]

    per_page = items.groupBy("page_id", "page_key").agg(
        pick(ENERGY_ITEMS["co2"], "value").alias("_co2"),
        pick(ENERGY_ITEMS["source"], "rank").alias("primary_source"),
        pick(ENERGY_ITEMS["price"], "value").alias("_price"),
        pick(ENERGY_ITEMS["generation"], "value").alias("_gen"))
    keyed = states.select("state", "abbreviation",
                          F.lower(F.regexp_replace("state", " ", "")).alias("page_key"))
    return (keyed.join(per_page, "page_key")
            .select("state", "abbreviation", _number(F.col("_co2")).alias("co2_mwh"), "primary_source",
                    (_number(F.col("_price")) * 10).alias("electricity_price_mwh"),
                    _number(F.col("_gen")).alias("generation_mwh")))


def states_without_profile(profiles: DataFrame, states: DataFrame) -> DataFrame:
    return states.select("state", "abbreviation").join(profiles.select("state"), "state", "left_anti")


# Box-office charts ----------------------------------------------------------------------------

def _chart_parts(pages: DataFrame, decoded=None):
    latest, rows = _topic_parts(pages, "box_office", decoded)
    has = _lower_has
    chosen = choose_tables(rows, has("movie"), {
        "_movie": has("movie"), "_gross": has("gross"), "_genre": has("genre"), "_mpaa": has("mpaa"),
        "_tickets": has("ticket"), "_release": lambda t: F.lower(t).contains("release") | F.lower(t).contains("date")})
    return latest, rows, chosen.where(F.col("_gross").isNotNull())


def yearly_charts(pages: DataFrame, decoded=None) -> DataFrame:
    """One row per film of each year's chart: gross and tickets as whole numbers, release date."""
    latest, rows, chosen = _chart_parts(pages, decoded)
    body = body_rows(rows, chosen)
    year = latest.select("page_id", _key_part(0).try_cast("int").alias("year"))
    films = body.select("page_id", "row_index", _cell("_movie").alias("movie"), _cell("_genre").alias("genre"),
                        _cell("_mpaa").alias("mpaa"), parse_digits(_cell("_gross")).alias("gross"),
                        parse_digits(_cell("_tickets")).alias("tickets_sold"),
                        parse_date_multi(_cell("_release")).alias("release_date"))
    return (films.join(year, "page_id")
            .where(~F.coalesce(F.col("genre").isin(*CHART_FOOTERS), F.lit(False)))
            .select("year", "movie", "genre", "mpaa", "gross", "tickets_sold", "release_date", "page_id"))


def chart_years_missing(pages: DataFrame, decoded=None) -> DataFrame:
    """Box-office years whose latest pages hold no usable chart."""
    latest, _, chosen = _chart_parts(pages, decoded)
    years = latest.select("page_id", _key_part(0).try_cast("int").alias("year"))
    ok = years.join(chosen, "page_id", "left_semi").select("year").distinct()
    return years.select("year").distinct().join(ok, "year", "left_anti")


# Cells and audit ------------------------------------------------------------------------------

def html_table_cells(pages: DataFrame) -> DataFrame:
    latest = latest_pages(pages)
    return html_cells(latest).select("page_id", "table_index", "row_index", "col_index", "is_header", "text")


def page_ingest_audit(pages: DataFrame, states: DataFrame) -> DataFrame:
    """Per (topic, page_key): attempts, failures, and rows the topic's parser got from its latest page.

    The three topic parsers share one decoding of the latest pages.
    """
    attempts = pages.groupBy("topic", "page_key").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(~usable(pages) | F.col("http_status").isNull(), 1)).alias("failures"))
    decoded = decode_pages(pages)
    latest = decoded[0].select("topic", "page_key", "page_id")
    per_page = (county_results(pages, decoded).groupBy("page_id").agg(F.count(F.lit(1)).alias("n"))
                .unionByName(yearly_charts(pages, decoded).groupBy("page_id").agg(F.count(F.lit(1)).alias("n"))))
    energy = (state_energy_profiles(pages, states, decoded).select("state")
              .join(states.select("state", F.lower(F.regexp_replace("state", " ", "")).alias("page_key")), "state")
              .join(latest.where(F.col("topic") == "energy").select("page_key", "page_id"), "page_key")
              .groupBy("page_id").agg(F.count(F.lit(1)).alias("n")))
    counts = per_page.unionByName(energy)
    extracted = latest.join(counts, "page_id", "left").select(
        "topic", "page_key", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("rows_extracted"))
    return (attempts.join(extracted, ["topic", "page_key"], "left")
            .select("topic", "page_key", "attempts", "failures",
                    (F.coalesce(F.col("rows_extracted"), F.lit(0)) > 0).alias("has_table"),
                    F.coalesce(F.col("rows_extracted"), F.lit(0)).cast("long").alias("rows_extracted")))


def _against_totals(rows: DataFrame, data: Column, measures: dict[str, tuple[Column, Column]]) -> DataFrame:
    """Per page and measure: the sum over ``data`` rows, their unread cells, and the printed total.

    ``measures`` maps a name to its number in a row and to the test for the row with its total; the last
    such row counts.
    """
    whole = lambda c: c.cast("long")
    sums = [F.struct(
        F.lit(name).alias("measure"), whole(F.coalesce(F.sum(F.when(data, value)), F.lit(0))).alias("extracted"),
        F.count(F.when(data & value.isNull(), 1)).alias("unread"),
        whole(F.max(F.when(total, F.struct("row_index", value.alias("value"))))["value"]).alias("stated"))
        for name, (value, total) in measures.items()]
    return rows.groupBy("page_id").agg(F.array(*sums).alias("found")).select("page_id", F.inline("found"))


def reconcile_page_totals(pages: DataFrame) -> DataFrame:
    """Votes and film grosses read from each page against the totals printed on it.

    ``extracted`` sums the rows that the page's parser keeps, ``unread`` counts those of them without a
    number, and ``difference`` is what the printed total has beyond them.
    """
    decoded = decode_pages(pages)
    of_table = lambda rows, chosen: rows.join(chosen, "page_id").where(F.col("table_index") == F.col("_table"))
    yes = lambda c: F.coalesce(c, F.lit(False))

    _, rows, chosen = _county_parts(pages, decoded)
    first = F.get(F.col("cells"), F.lit(0))["trimmed"]
    total = yes(F.lower(first).startswith("total"))
    votes = _against_totals(of_table(rows, chosen), ~F.col("header_row") & ~total & ~yes(first == F.col("header_label")), {
        party: (parse_grouped_integer(_cell(column)), total) for party, column in (("republican", "_rep"), ("democratic", "_dem"))})

    _, rows, chosen = _chart_parts(pages, decoded)
    genre = _cell("_genre")
    films = _against_totals(of_table(rows, chosen), ~F.col("header_row") & ~yes(genre.isin(*CHART_FOOTERS)), {
        name: (parse_digits(_cell(column)), yes(genre == footer))
        for name, column, footer in zip(("gross", "tickets_sold"), ("_gross", "_tickets"), CHART_FOOTERS, strict=True)})
    return decoded[0].select("topic", "page_key", "page_id").join(votes.union(films), "page_id").select(
        "topic", "page_key", "measure", "extracted", "unread", "stated", (F.col("stated") - F.col("extracted")).alias("difference"))


def fetch_queue(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Requested keys without a usable page: the newest request's address and the fetches that failed."""
    key = ["topic", "page_key"]
    wanted = requests.groupBy(*key).agg(F.max_by("url", "request_id").alias("url"))
    tried = pages.groupBy(*key).agg(F.count(F.lit(1)).alias("attempts"), F.max(usable(pages)).alias("_usable"))
    return (join_on_keys(wanted, tried, key, "left").where(~F.coalesce("_usable", F.lit(False)))
            .select(*key, "url", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts")))


# Jobs -----------------------------------------------------------------------------------------

def run_page_fetch_queue(spark, data_dir):
    """Pages still to be fetched, new ones as well as those that only failed so far."""
    return fetch_queue(read_table(spark, data_dir, "page_requests"), read_table(spark, data_dir, "scraped_pages"))


def run_reconcile_page_totals(spark, data_dir):
    return reconcile_page_totals(read_table(spark, data_dir, "scraped_pages"))


def run_county_tables_missing(spark, data_dir):
    """Election state-years whose latest page holds no county-level results table."""
    return county_table_missing(read_table(spark, data_dir, "scraped_pages"))


def run_chart_years_missing(spark, data_dir):
    """Box-office years whose latest page holds no chart with a gross column."""
    return chart_years_missing(read_table(spark, data_dir, "scraped_pages"))


def run_states_without_profile(spark, data_dir):
    """States of the state list with no usable energy profile page."""
    states = read_table(spark, data_dir, "state_codes")
    return states_without_profile(state_energy_profiles(read_table(spark, data_dir, "scraped_pages"), states),
                                  states)


def run_html_table_cells(spark, data_dir):
    return html_table_cells(read_table(spark, data_dir, "scraped_pages"))


def run_page_ingest_audit(spark, data_dir):
    return page_ingest_audit(read_table(spark, data_dir, "scraped_pages"), read_table(spark, data_dir, "state_codes"))


PAGE_FETCH_QUEUE_SQL = """SELECT r.topic, r.page_key, arg_max(r.url, r.request_id) AS url,
       (SELECT count(*) FROM scraped_pages p WHERE p.topic IS NOT DISTINCT FROM r.topic
        AND p.page_key IS NOT DISTINCT FROM r.page_key) AS attempts
FROM page_requests r WHERE NOT EXISTS (
  SELECT 1 FROM scraped_pages p WHERE p.topic IS NOT DISTINCT FROM r.topic AND p.page_key IS NOT DISTINCT FROM r.page_key
  AND p.http_status = 200 AND p.html IS NOT NULL)
GROUP BY r.topic, r.page_key"""

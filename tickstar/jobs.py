"""Runnable jobs: each reads its input tables from a folder and returns a DataFrame.

Every function here has the signature ``job(spark, data_dir) -> DataFrame``.
``data_dir`` holds one Parquet table per input (``ticks``, ``raw_lines``,
``archives``, ``day_files``, ``manifest_snapshots``, ``commodity_dim``).  Jobs that write
(loads, staging, streams) write below the session's checkpoint folder
(``spark.checkpoint.dir``) in a fresh sub-folder per run and return what
they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstar.operators import activity, dimensions, facts, keys, lookups, market, sketches
from tickstar.sources import archives, csv_files, lines, manifest
from tickstar.plans import clustering, commodity_merge as merge, file_loads, loads, summaries
from tickstar.plans.warehouse import Warehouse
from tickstar.schemas import FACT_COLUMNS
from tickstar.session import scratch_path
from tickstar.sources.tables import read_table


def _ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticks")


def _commodity_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "commodity_dim")


def _set_aside(rejected: DataFrame, job: str) -> None:
    """Store what a job rejects, with the reasons, as ``<job>-rejected-<run>`` below the checkpoint folder."""
    rejected.write.parquet(scratch_path(rejected.sparkSession, f"{job}-rejected"))


# ---------------------------------------------------------------- dimensions


def _after_first_load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A dimension as the first load of the ticks leaves it in an empty warehouse."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    loads.bootstrap_dimensions(wh, _ticks(spark, data_dir))
    return wh.read(table)


def dim_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """The action dimension (message codes)."""
    return _after_first_load(spark, data_dir, "Dim_Action")


def dim_contract_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contract type dimension."""
    return _after_first_load(spark, data_dir, "Dim_ContractType")


def dim_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery-month dimension."""
    return _after_first_load(spark, data_dir, "Dim_Month")


def dim_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contract-year dimension, 2000-2050."""
    return _after_first_load(spark, data_dir, "Dim_Year")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar dimension, 2020-01-01 to 2030-12-31."""
    return _after_first_load(spark, data_dir, "Dim_Date")


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time-of-day dimension, one row per second."""
    return _after_first_load(spark, data_dir, "Dim_Time")


def dim_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A commodity dimension built from the ticks alone, for a first load."""
    return keys.dim_commodity(_ticks(spark, data_dir))


# ------------------------------------------------------------------- lookups


def lookup_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commodity key of every (file, line, code)."""
    return lookups.lookup_one(
        _ticks(spark, data_dir), _commodity_dim(spark, data_dir), "Comm", check_unique=True
    )


def lookup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month key of every (file, line, month letter)."""
    return lookups.lookup_one(_ticks(spark, data_dir), dimensions.dim_month(spark), "Mth_Code")


def lookup_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year key of every (file, line, year)."""
    return lookups.lookup_one(_ticks(spark, data_dir), dimensions.dim_year(spark), "Year")


def lookup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar check of every (file, line, trade date)."""
    return lookups.lookup_one(_ticks(spark, data_dir), dimensions.dim_date(spark), "Trade_Date")


def lookup_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clock-time check of every (file, line, time)."""
    return lookups.lookup_one(_ticks(spark, data_dir), dimensions.dim_time(spark), "Log_Time")


def lookup_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message-code check of every (file, line, code)."""
    return lookups.lookup_one(_ticks(spark, data_dir), dimensions.dim_action(spark), "Msg_Code")


# ---------------------------------------------------------- codes and keys


def commodity_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct commodity codes with their row counts."""
    return keys.commodity_distinct(_ticks(spark, data_dir))


def commodity_new_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes the warehouse dimension does not hold yet."""
    return keys.commodity_new_codes(
        _ticks(spark, data_dir), _commodity_dim(spark, data_dir)
    ).select("code", "first_archive", "first_file_date", "rows")


def commodity_next_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys for the unseen codes."""
    return keys.commodity_next_keys(_ticks(spark, data_dir), _commodity_dim(spark, data_dir))


def dimension_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """State of the commodity dimension."""
    return keys.dimension_counts(_commodity_dim(spark, data_dir), _ticks(spark, data_dir))


def tick_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten tick columns of every row."""
    from tickstar.operators.ticks import tick_project as project

    return project(_ticks(spark, data_dir))


def transaction_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic 64-bit id of every distinct tick."""
    return facts.transaction_ids(_ticks(spark, data_dir))


# ------------------------------------------------------------------ reports


def daily_trade_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades and volume per commodity per trading day."""
    return activity.daily_trade_volume(_ticks(spark, data_dir))


def commodity_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading life of each commodity."""
    return activity.commodity_activity(_ticks(spark, data_dir))


def lookup_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup misses per day file."""
    from tickstar.operators import quality

    return quality.lookup_miss_report(_ticks(spark, data_dir), _commodity_dim(spark, data_dir))


def batch_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per day file, as loaded and distinct."""
    from tickstar.operators import quality

    return quality.batch_row_count(_ticks(spark, data_dir))


def tick_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspicious values per day file."""
    from tickstar.operators import quality

    return quality.tick_quality_report(_ticks(spark, data_dir))


def duplicate_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages repeated on several lines of one file."""
    from tickstar.operators import quality

    return quality.duplicate_ticks(_ticks(spark, data_dir))


def late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows dated off the day their file covers."""
    from tickstar.operators import quality

    return quality.late_ticks(_ticks(spark, data_dir))


# ------------------------------------------------------------ market reports


def ohlc_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily OHLC bars per contract."""
    return market.ohlc_daily(_ticks(spark, data_dir))


def ohlc_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute OHLC bars per contract."""
    return market.ohlc_minute_bars(_ticks(spark, data_dir))


def vwap_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily VWAP per contract."""
    return market.vwap_daily(_ticks(spark, data_dir))


def daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily close and change per contract."""
    return market.daily_close(_ticks(spark, data_dir))


def term_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Futures closes by delivery month per commodity and day."""
    return market.term_structure(_ticks(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intraday realised volatility from five-minute closes."""
    return market.realized_volatility(_ticks(spark, data_dir))


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume by hour of day per commodity."""
    return market.intraday_volume_profile(_ticks(spark, data_dir))


def put_call_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put and call volume per commodity and day."""
    return market.put_call_ratio(_ticks(spark, data_dir))


def strike_volume_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Option volume by strike per series."""
    return market.strike_volume_ladder(_ticks(spark, data_dir))


def top_contracts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most traded contracts per day."""
    return market.top_contracts_daily(_ticks(spark, data_dir))


def rolling_volume_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume with its 20-trading-day average per commodity."""
    return market.rolling_volume_avg(_ticks(spark, data_dir))


def commodity_volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share and rank of each commodity in the day's volume."""
    return market.commodity_volume_share(_ticks(spark, data_dir))


def block_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades of 500 lots or more with their share of the day."""
    return market.block_trades(_ticks(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades more than 10% away from the day's median."""
    return market.price_outliers(_ticks(spark, data_dir))


def trade_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest silence between trades per commodity and day."""
    return market.trade_gap_report(_ticks(spark, data_dir))


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of daily futures returns for every commodity pair."""
    return market.return_correlation(_ticks(spark, data_dir))


def quote_at_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prevailing bid and ask at every trade."""
    from tickstar.operators import quotes

    return quotes.quote_at_trade(_ticks(spark, data_dir))


def bid_ask_spread_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prevailing bid, ask and spread at the end of each minute."""
    from tickstar.operators import quotes

    return quotes.bid_ask_spread_minute(_ticks(spark, data_dir))


def implied_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Black-76 implied volatility of option trades."""
    from tickstar.operators import options

    return options.implied_volatility(_ticks(spark, data_dir))


def order_flow_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume driven by buyers and by sellers per commodity and day."""
    from tickstar.operators import quotes

    return quotes.order_flow_imbalance(_ticks(spark, data_dir))


def execution_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread paid, price impact and what the other side earned, per commodity and day."""
    from tickstar.operators import quotes

    return quotes.execution_cost(_ticks(spark, data_dir))


def crossed_market_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each contract was quoted on both sides and crossed, per day."""
    from tickstar.operators import quotes

    return quotes.crossed_market_time(_ticks(spark, data_dir))


def volatility_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implied volatility per commodity, day, delivery and moneyness."""
    from tickstar.operators import options

    return options.volatility_surface(_ticks(spark, data_dir))


def continuous_futures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous daily futures price per commodity, adjusted where it rolls."""
    return market.continuous_futures(_ticks(spark, data_dir))


# -------------------------------------------------------------- sketches


def approx_distinct_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct contracts per day."""
    return sketches.approx_distinct_contracts(_ticks(spark, data_dir))


def contracts_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct contracts in any period of trading days, from sketches stored per day file and day."""
    found = sketches.contract_sketches(_ticks(spark, data_dir))
    path = scratch_path(spark, "contract-sketches")
    found.write.parquet(path)
    return sketches.contracts_by_period(spark.read.schema(found.schema).parquet(path))


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated trade-size quantiles per commodity."""
    return sketches.approx_trade_size_quantiles(_ticks(spark, data_dir))


def approx_heavy_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts with at least 1% of traded volume."""
    return sketches.approx_heavy_contracts(_ticks(spark, data_dir))


def tick_sample_by_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 1% sample of distinct ticks."""
    return sketches.tick_sample_by_commodity(_ticks(spark, data_dir))


# --------------------------------------------------------------- listings

EXAMPLE_URL_TEMPLATE = "https://feed.example.invalid/{key}/tick.zip"


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "manifest_snapshots")


def manifest_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing items, one row per item of every parsable fetch; the other fetches are set aside."""
    items, rejected = manifest.manifest_scan(_snapshots(spark, data_dir))
    _set_aside(rejected, "manifest-scan")
    return items


def manifest_drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing items with key, date and file name present."""
    items, _ = manifest.manifest_scan(_snapshots(spark, data_dir))
    return manifest.drop_incomplete(items)


def manifest_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest complete entry of every fetch."""
    items, _ = manifest.manifest_scan(_snapshots(spark, data_dir))
    return manifest.latest_entries(items)


def manifest_fresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freshness of the listing as of every day with a fetch."""
    return manifest.manifest_fresh_daily(_snapshots(spark, data_dir))


def manifest_pick_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive to download per fetch; failed and unparsable fetches are set aside."""
    picks, skipped = manifest.manifest_pick_archive(_snapshots(spark, data_dir))
    _set_aside(skipped, "manifest-pick-archive")
    return picks


def missed_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each listed day file was picked by a daily run and has landed."""
    return manifest.missed_files(_snapshots(spark, data_dir), read_table(spark, data_dir, "day_files"))


def manifest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries added, removed and altered between fetches."""
    return manifest.manifest_changes(_snapshots(spark, data_dir))


def previous_day_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous-day label per fetch day."""
    return manifest.previous_day_label(_snapshots(spark, data_dir))


def archive_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download address and CSV name of every complete entry."""
    items, _ = manifest.manifest_scan(_snapshots(spark, data_dir))
    return manifest.archive_names(items, EXAMPLE_URL_TEMPLATE)


# --------------------------------------------------------- archives and lines


def archive_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered lines of every readable archive; unreadable ones are set aside."""
    landed = read_table(spark, data_dir, "archives")
    _set_aside(archives.inspect_archives(landed).where("reason IS NOT NULL").select("path", "reason"), "archive-extract")
    return archives.extract_lines(landed)


def archive_inventory_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readability and revision status of every landed archive."""
    return archives.archive_inventory(read_table(spark, data_dir, "archives"))


def csv_header_bind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header check of every staged file."""
    return lines.headers(read_table(spark, data_dir, "raw_lines"))


def tick_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ticks parsed from the staged lines and stored; bad lines and files are set aside."""
    ticks, rejected = lines.parse_lines(read_table(spark, data_dir, "raw_lines"))
    _set_aside(rejected, "tick-parse")
    path = scratch_path(spark, "parsed-ticks")
    ticks.write.parquet(path)
    return spark.read.schema(ticks.schema).parquet(path)


def _checked_csv_lines(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Checked lines of CSV day files, stored; what is wrong with them is also set aside."""
    checked = csv_files.check_csv_lines(files)
    path = scratch_path(spark, "csv-lines")
    checked.write.parquet(path)
    checked = spark.read.schema(checked.schema).parquet(path)
    _set_aside(csv_files.quarantined(checked), "csv-lines")
    return checked


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ticks of the landed CSV day files; bad lines and files are set aside."""
    checked = _checked_csv_lines(spark, read_table(spark, data_dir, "day_files"))
    return csv_files.good_ticks(checked).drop("line_no")


# ------------------------------------------------------------------- loads


def _fresh_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """A new, empty warehouse below the checkpoint root, seeded with the
    existing commodity dimension of ``data_dir``."""
    root = scratch_path(spark, "warehouse")
    wh = Warehouse(spark, root, database="wh_" + root.rsplit("-", 1)[-1])
    wh.append_commodities(_commodity_dim(spark, data_dir))
    return wh


def _fact_columns(df: DataFrame) -> DataFrame:
    return df.select(*FACT_COLUMNS)


def warehouse_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared columns of the eight warehouse tables after creating them (twice)."""
    wh = _fresh_warehouse(spark, data_dir)
    wh.create()
    wh.create()
    return wh.declared_columns()


def bootstrap_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the seven dimensions after a first load's bootstrap."""
    wh = _fresh_warehouse(spark, data_dir)
    return loads.bootstrap_dimensions(wh, _ticks(spark, data_dir))


def commodity_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The commodity dimension after appending the unseen codes."""
    wh = _fresh_warehouse(spark, data_dir)
    return loads.commodity_upsert_report(wh, _ticks(spark, data_dir))


def fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact of all ticks resolved against the commodity dimension as given."""
    wh = _fresh_warehouse(spark, data_dir)
    loads.ensure_generated_dimensions(wh)
    return _fact_columns(loads.fact_load(wh, _ticks(spark, data_dir)))


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact rows of the first day file after loading it end to end."""
    ticks = _ticks(spark, data_dir)
    wh = _fresh_warehouse(spark, data_dir)
    archive = loads.first_file(ticks)
    if archive is None:
        return _fact_columns(wh.fact().where("false"))
    return _fact_columns(loads.daily_load(wh, ticks, archive))


def backfill_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole fact after loading every day file in date order."""
    wh = _fresh_warehouse(spark, data_dir)
    return _fact_columns(loads.backfill_load(wh, _ticks(spark, data_dir)))


def _load_day_files(spark: SparkSession, data_dir: str) -> tuple[Warehouse, DataFrame, DataFrame, DataFrame]:
    """A warehouse with every landed CSV day file loaded; the files, their checked lines and the stored log."""
    wh = _fresh_warehouse(spark, data_dir)
    files = read_table(spark, data_dir, "day_files")
    checked = _checked_csv_lines(spark, files)
    log = file_loads.load_day_files(wh, files, checked)
    log.write.parquet(wh.path("load_log"))
    return wh, files, checked, spark.read.schema(log.schema).parquet(wh.path("load_log"))


def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log of loading every landed CSV day file; it is stored in the warehouse's folder."""
    return _load_day_files(spark, data_dir)[3]


def summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the daily trading summary while the landed CSV day files were loaded."""
    wh, files, checked, _ = _load_day_files(spark, data_dir)
    return summaries.update_summary(wh, files, checked)


def market_tape(spark: SparkSession, data_dir: str) -> DataFrame:
    """All messages of the landed CSV day files in time order, numbered per trading day and stored by day."""
    from tickstar.operators import tape

    files = read_table(spark, data_dir, "day_files")
    checked = _checked_csv_lines(spark, files)
    standing = file_loads.standing_files(files, checked)
    messages = tape.market_tape(csv_files.good_ticks(checked).join(standing, "path"))
    path = scratch_path(spark, "market-tape")
    messages.write.partitionBy("trade_date").parquet(path)
    return spark.read.schema(messages.schema).parquet(path).select(*messages.columns)


def listed_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact after the daily runs loaded each day file that the listings newly named.

    The files are kept unchanged in a raw zone and their records counted;
    picked files that never landed are set aside.
    """
    wh = _fresh_warehouse(spark, data_dir)
    files = read_table(spark, data_dir, "day_files")
    listed = file_loads.listed_files(_snapshots(spark, data_dir), files).checkpoint(eager=True)
    _set_aside(listed.where("path IS NULL").select("name", "file_date"), "not-landed")
    checked = _checked_csv_lines(spark, files.join(listed, "path", "left_semi"))
    checked.where("line_no > 0").groupBy("path").agg(
        F.count(F.lit(1)).alias("records"), F.count("reason").alias("bad_lines")
    ).write.parquet(wh.path("load_records"))
    return _fact_columns(file_loads.load_listed_files(wh, listed, checked)).drop("SourceLine")


def volume_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading in a backfilled warehouse by month, commodity and contract type, with subtotals."""
    wh = _fresh_warehouse(spark, data_dir)
    return activity.volume_cube(loads.backfill_load(wh, _ticks(spark, data_dir)), wh.dimensions())


def commodity_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of a backfilled warehouse after giving each commodity's fact rows one key."""
    wh = _fresh_warehouse(spark, data_dir)
    loads.backfill_load(wh, _ticks(spark, data_dir))
    return merge.merge_commodities(wh)


def fact_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many files of a clustered copy of a backfilled fact a filter on day, commodity or time must read."""
    wh = _fresh_warehouse(spark, data_dir)
    loads.backfill_load(wh, _ticks(spark, data_dir))
    return clustering.files_read(spark.read.schema(wh.fact().schema).parquet(clustering.write_clustered(wh)))


def sorted_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch of a backfilled fact: rows and whether they are stored in id order."""
    wh = _fresh_warehouse(spark, data_dir)
    loads.backfill_load(wh, _ticks(spark, data_dir))
    return loads.sorted_check(wh)


def referential_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key checks of a backfilled warehouse."""
    wh = _fresh_warehouse(spark, data_dir)
    loads.backfill_load(wh, _ticks(spark, data_dir))
    return loads.referential_integrity(wh)


def raw_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw zone after staging every landed archive."""
    from tickstar.plans import raw_zone

    root = scratch_path(spark, "raw")
    archives_df = read_table(spark, data_dir, "archives")
    raw_zone.stage_archives(archives_df, f"{root}/zone", f"{root}/quarantine")
    return raw_zone.read_zone(spark, f"{root}/zone")


# ------------------------------------------------------------------ models


def price_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commodity trading days grouped into volatility/volume/spread regimes."""
    from tickstar.operators import models

    return models.price_regime_clusters(_ticks(spark, data_dir))


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day traded volume per commodity from a model of recent volumes."""
    from tickstar.operators import models

    return models.volume_forecast(_ticks(spark, data_dir))

"""Each job whose result SQL can state is compared with that SQL run by
DuckDB over the same Parquet tables (sf0.01 and the odd-rows copy)."""

from __future__ import annotations

import duckdb
import pandas as pd
import pytest

from quotelab.plans import curation, explore, loading, market, profiling, quality, volatility

CASES = [
    (loading.read_book_job, loading.READ_BOOK_SQL),
    (loading.tag_solo_book_job, loading.TAG_SOLO_BOOK_SQL),
    (loading.quote_features_job, loading.QUOTE_FEATURES_SQL),
    (loading.clean_quotes_job, loading.CLEAN_QUOTES_SQL),
    (loading.rejected_quotes_job, loading.REJECTED_QUOTES_SQL),
    (loading.seconds_range_job, loading.SECONDS_RANGE_SQL),
    (profiling.market_overview_job, profiling.MARKET_OVERVIEW_SQL),
    (profiling.null_profile_job, profiling.NULL_PROFILE_SQL),
    (profiling.row_counts_job, profiling.ROW_COUNTS_SQL),
    (profiling.describe_features_job, profiling.DESCRIBE_FEATURES_SQL),
    (profiling.updates_per_second_job, profiling.UPDATES_PER_SECOND_SQL),
    (profiling.seconds_bounds_job, profiling.SECONDS_BOUNDS_SQL),
    (profiling.profile_book_job, profiling.PROFILE_BOOK_SQL),
    (profiling.profile_solo_book_job, profiling.PROFILE_SOLO_BOOK_SQL),
    (profiling.stock_folder_profile_job, profiling.STOCK_FOLDER_PROFILE_SQL),
    (volatility.rolling_features_job, volatility.ROLLING_FEATURES_SQL),
    (loading.minute_bars_job, loading.MINUTE_BARS_SQL),
    (volatility.stock_summary_job, volatility.STOCK_SUMMARY_SQL),
    (volatility.session_features_job, volatility.SESSION_FEATURES_SQL),
    (volatility.complete_session_features_job, volatility.COMPLETE_SESSION_FEATURES_SQL),
    (volatility.stock_session_features_job, volatility.STOCK_SESSION_FEATURES_SQL),
    (volatility.top_volatile_stocks_by_session_job, volatility.TOP_VOLATILE_STOCKS_BY_SESSION_SQL),
    (volatility.volatility_top_stocks_job, volatility.VOLATILITY_TOP_STOCKS_SQL),
    (volatility.named_top_volatile_stocks_job, volatility.NAMED_TOP_VOLATILE_STOCKS_SQL),
    (explore.range_kpis_job, explore.RANGE_KPIS_SQL),
    (explore.spread_histogram_job, explore.SPREAD_HISTOGRAM_SQL),
    (explore.spread_by_second_job, explore.SPREAD_BY_SECOND_SQL),
    (explore.liquidity_box_job, explore.LIQUIDITY_BOX_SQL),
    (explore.explore_dashboard_job, explore.EXPLORE_DASHBOARD_SQL),
    (quality.book_validation_summary_job, quality.BOOK_VALIDATION_SUMMARY_SQL),
    (quality.unknown_stocks_job, quality.UNKNOWN_STOCKS_SQL),
    (quality.late_snapshots_by_session_job, quality.LATE_SNAPSHOTS_BY_SESSION_SQL),
    (quality.late_feature_revisions_job, quality.LATE_FEATURE_REVISIONS_SQL),
    (curation.curated_book_job, curation.CURATED_BOOK_SQL),
    (market.daily_liquidity_job, market.DAILY_LIQUIDITY_SQL),
    (market.imbalance_signal_job, market.IMBALANCE_SIGNAL_SQL),
    (market.aligned_mid_prices_job, market.ALIGNED_MID_PRICES_SQL),
    (market.market_betas_job, market.MARKET_BETAS_SQL),
]


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if pd.api.types.infer_dtype(df[c], skipna=True) == "date":
            df[c] = pd.to_datetime(df[c])
        s = df[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            df[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if df[c].dtype.kind == "M":
            df[c] = df[c].astype("datetime64[us]")
        elif df[c].dtype.kind == "f":
            df[c] = df[c].round(9)
        elif df[c].dtype.kind in "iu":
            df[c] = df[c].astype("float64")
    return df.sort_values(list(df.columns), na_position="first").reset_index(drop=True)


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in ("book_snapshots", "solo_book", "instruments", "sessions"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    got = _norm(job(spark, folder).toPandas())
    exp = _norm(_duck(folder).sql(sql).df())
    assert list(got.columns) == list(exp.columns)
    pd.testing.assert_frame_equal(got, exp, check_dtype=False, atol=1e-8, rtol=1e-7)

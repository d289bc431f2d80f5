"""Explicit schemas for all library inputs. Avoiding schema inference means no input is scanned twice."""

TICKS = "seq bigint, stock string, price double, ts timestamp"
MESSAGES = "msg_offset bigint, broker_ts timestamp, payload binary"
PARTITIONED_MESSAGES = f"msg_partition int, {MESSAGES}"
ARCHIVE_LINES = "line_id bigint, file_name string, line_text string"
LISTINGS = "stock string, start_price double"
WATCHLISTS = "watchlist_id bigint, stock string"
CHART_REQUESTS = "request_id bigint, requested_at timestamp, stock string"
STREAM_SESSIONS = "session_id bigint, started_at timestamp, stopped_at timestamp"

REJECTED_MESSAGES = "msg_partition int, msg_offset bigint, broker_ts timestamp, reason string, payload binary"
REJECTED_LINES = "file_name string, line_text string"

SNAPSHOT = """
    stock string, avg_price double, max_price double, min_price double, total_ticks bigint,
    volatility double, current_price double, coeff_variation double, z_score double,
    is_anomaly boolean, momentum double, trend string
"""

REPORT_SUMMARY = """
    timestamp double, total_rows bigint, stock_count bigint, correlation_status string, rows_used bigint
"""
REPORT_STOCKS = """
    stock string,
    descriptive struct<
        mean: double, std: double, min: double, max: double, count: bigint, skewness: double,
        kurtosis: double, p25: double, p50: double, p75: double, p95: double, cv: double,
        price_range: double>,
    predictions struct<
        predicted_next: double, predictions: array<double>, r2: double, rmse: double,
        model_status: string, data_points: bigint>,
    bollinger struct<
        upper_band: double, lower_band: double, middle_band: double, band_width: double,
        current_price: double, signal: string>,
    trends struct<
        trend: string, slope: double, recent_ticks: bigint, first_price: double, last_price: double,
        pct_change: double>
"""
REPORT_PAIRS = """
    stock_a string, stock_b string, pair string, correlation double, strength string, direction string
"""

HEADLINE_KPIS = """
    total_messages bigint, active_stocks bigint, anomaly_count bigint, uptime_seconds bigint,
    batch_status string, batch_total_rows bigint, batch_stocks bigint
"""

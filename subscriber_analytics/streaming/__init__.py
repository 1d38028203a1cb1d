"""Streaming jobs: feeds read as file streams, merged into silver stores kept by key range."""

from subscriber_analytics.streaming.jobs import (
    daily_revenue_stream, daily_usage_stream, heavy_session_alerts, quota_alert_stream,
    start_usage_ingest, usage_stream_ingest,
)

__all__ = ["daily_revenue_stream", "daily_usage_stream", "heavy_session_alerts",
           "quota_alert_stream", "start_usage_ingest", "usage_stream_ingest"]

"""Each batch job against its DuckDB statement, on the small tables and a medium one."""

from __future__ import annotations

import importlib

import pytest

from tests.conftest import assert_same_rows

MODULES = [
    "tidemark.plans.ingest",
    "tidemark.plans.positions",
    "tidemark.plans.monitoring",
    "tidemark.plans.lateness",
    "tidemark.plans.copies",
    "tidemark.plans.clicks",
    "tidemark.plans.orders",
    "tidemark.plans.outages",
    "tidemark.plans.sessions",
    "tidemark.plans.products",
]


def _pairs():
    out = []
    for name in MODULES:
        module = importlib.import_module(name)
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(module, attr[: -len("_SQL")].lower(), None)
                if callable(fn) and fn.__module__ == name:
                    out.append(pytest.param(fn, getattr(module, attr), id=fn.__name__))
    return out


PAIRS = _pairs()


def test_every_module_has_statements():
    assert len(PAIRS) >= 45


@pytest.mark.parametrize("fn, sql", PAIRS)
def test_matches_statement_small(spark, small_dir, fn, sql):
    assert_same_rows(fn(spark, small_dir), sql, small_dir)


MEDIUM = {
    "click_ingest", "order_ingest", "click_watermark_progress", "click_current_watermark", "partition_watermarks",
    "idle_timeout_sweep", "watermark_delay_sweep", "user_click_intervals", "product_price_change",
    "lateness_replay_vs_live", "pinned_copy_idle_sort", "click_time_sort", "event_time_disorder", "key_skew_report",
    "outage_bursts", "user_click_sessions", "abandoned_checkouts", "watermark_lag_per_tick", "click_ingest_strict",
    "product_click_price", "consumer_group_catch_up", "order_count_corrections",
}


@pytest.mark.parametrize("fn, sql", [p for p in PAIRS if p.id in MEDIUM])
def test_matches_statement_medium(spark, medium_dir, fn, sql):
    assert_same_rows(fn(spark, medium_dir), sql, medium_dir)

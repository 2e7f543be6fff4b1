"""Catalogue of the library's jobs by name, for the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crustflow.plans.cleaning import jobs as cleaning
from crustflow.plans.cleaning import upsert
from crustflow.plans.deliveries import metrics as deliveries
from crustflow.plans.insights import analytics as insights
from crustflow.plans.insights import model, trends
from crustflow.plans.kitchen import jobs as kitchen
from crustflow.plans.orders import metrics as orders
from crustflow.plans.quality import reports as quality
from crustflow.plans.quality import times as quality_times
from crustflow.plans.reports import jobs as reports
from crustflow.plans.staffing import jobs as staffing
from crustflow.streaming import jobs as streaming

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (cleaning, upsert, orders, deliveries, reports, quality, quality_times, kitchen, insights, model, trends, staffing, streaming)
_EXCLUDED = {"read_raw", "read_ingested_lines", "read_hourly_volume", "read_runner_success_counts", "read_stream", "stored_trips"}


def _is_job(name: str, fn: object, module) -> bool:
    if name.startswith("_") or name in _EXCLUDED or not inspect.isfunction(fn):
        return False
    if fn.__module__ != module.__name__:
        return False
    params = list(inspect.signature(fn).parameters)
    return params[:2] in (["spark", "data_dir"], ["spark", "export_dir"])


def catalogue() -> dict[str, Job]:
    """Every job function of (spark, folder) in the library, by name."""
    jobs: dict[str, Job] = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if _is_job(name, fn, module):
                jobs[name] = fn
    return jobs

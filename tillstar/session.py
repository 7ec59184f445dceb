"""Helpers to create a Spark session, ship code to executors, and run jobs concurrently."""

from __future__ import annotations

import importlib
import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tillstar.sources.storage import ScratchFolder

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

_SHIPPING_LOCK = threading.Lock()

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # A build or a streaming batch generates more classes than the default cache size of 100, which
    # would cause repeated compilation and JIT warm-up of the same classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tillstar", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with this library's default settings, overridden by ``settings``.

    Jobs also run in externally created sessions; results do not depend on these settings.
    """
    config = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def ship_package(spark: SparkSession, name: str = "tillstar") -> None:
    """Make a package importable on the executors, as ``--py-files`` would, once per application.

    A package imported from an archive is assumed to be on the executors already.
    """
    package_dir = Path(importlib.import_module(name).__file__).parent
    archive_name = f"{name}-shipped.zip"
    sc = spark.sparkContext
    with _SHIPPING_LOCK:
        if package_dir.is_dir() and not any(
            uri.endswith(archive_name) for uri in sc.listFiles
        ):
            archive = ScratchFolder(spark) / archive_name
            archive.create(_zip_modules(package_dir))
            sc.addPyFile(archive.uri)


def _zip_modules(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def run_in_parallel(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently to improve cluster utilization.

    Results are in submission order. If a job fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]

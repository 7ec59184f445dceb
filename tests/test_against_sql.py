"""Check that every job expressible in SQL matches its reference query run in DuckDB."""

from __future__ import annotations

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.dirty_inputs import generate_dirty_tables
from tests.support import assert_same_table, run_sql, write_inputs
from tillstar.jobs import discover_jobs
from tillstar.plans.build import build_star_schema

JOBS = discover_jobs()
APPROXIMATE_PACKAGES = ("estimates", "models")
JOBS_WITH_REQUIRED_OPTIONS = ("export_star_to_database", "load_from_live_sources")
# Given an input directory, these jobs also read deliveries, which a fresh star schema excludes.
JOBS_WITH_DELIVERIES = ("republish_mart_month",)


def get_job_package(name: str) -> str:
    return JOBS[name].__module__.split(".")[1]


def get_reference_sql(name: str) -> str:
    module = importlib.import_module(f"tillstar.{get_job_package(name)}.sql")
    return getattr(module, f"{name.upper()}_SQL")


EXACT_JOBS = [
    name
    for name in JOBS
    if get_job_package(name) not in APPROXIMATE_PACKAGES
    and name not in JOBS_WITH_REQUIRED_OPTIONS
]
STAR_READER_JOBS = [
    name
    for name in EXACT_JOBS
    if "source" in JOBS[name].__annotations__ and name not in JOBS_WITH_DELIVERIES
]
CASES = [
    *((inputs, name) for inputs in ("sample", "dirty", "empty") for name in EXACT_JOBS),
    *(("published", name) for name in STAR_READER_JOBS),
]


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory) -> dict[str, str]:
    dirty_dir = write_inputs(
        tmp_path_factory.mktemp("dirty"), **generate_dirty_tables(seed=1)
    )
    return {
        "sample": str(data_root / "sf0.01"),
        "dirty": dirty_dir,
        "empty": write_inputs(tmp_path_factory.mktemp("empty")),
        "published": dirty_dir,
    }


@pytest.fixture(scope="module")
def results(spark, folders, request, tmp_path_factory):
    """Run the selected cases concurrently, since query planning dominates on small inputs."""
    selected_cases = [
        (item.callspec.params["inputs"], item.callspec.params["name"])
        for item in request.session.items
        if item.module is request.module
    ]
    sources = {**folders, "published": str(tmp_path_factory.mktemp("published"))}
    if any(inputs == "published" for inputs, _ in selected_cases):
        build_star_schema(spark, folders["dirty"], sources["published"])

    def run_job(inputs: str, name: str):
        return JOBS[name](spark, sources[inputs]).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(run_job, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("inputs", "name"), CASES)
def test_job_matches_reference_sql(results, folders, inputs, name):
    assert_same_table(
        results[inputs, name].result(),
        run_sql(folders[inputs], get_reference_sql(name)),
    )

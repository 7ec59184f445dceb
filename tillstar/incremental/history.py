"""SCD Type 2 history of store type and headcount, from repeated crawls of the store service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.duplicates import get_latest_per_key
from tillstar.operators.joins import lookup_join
from tillstar.operators.ordering import SortedSlices
from tillstar.plans.dimensions import STORES
from tillstar.sources.deliveries import parse_store_responses
from tillstar.sources.inputs import read_input, split_into_deliveries
from tillstar.sources.ledger import DAY_COLUMN, stage_unseen
from tillstar.sources.storage import ScratchFolder
from tillstar.sources.warehouse import Warehouse

HISTORY_TABLE = "store_history"
OBSERVATIONS_TABLE = "store_sightings"

TRACKED_COLUMNS = ("store_type", "staff_numbers")

_ORDERING_COLUMNS = ("fetched_at", "request_id")
_HISTORY_SCHEMA = (
    "store_code string, version int, store_type string, staff_numbers smallint, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz, sightings bigint, first_request_id bigint"
)


def apply_store_responses(warehouse: Warehouse, responses: DataFrame) -> None:
    """Merge new or late-arriving crawl responses into the stored history.

    For each affected store, only the version covering its earliest new observation and any later
    versions are recomputed.
    """
    observations = STORES.typed_rows(parse_store_responses(responses)).select(
        "store_code", *_ORDERING_COLUMNS, *TRACKED_COLUMNS
    )
    staged = stage_unseen(
        warehouse,
        OBSERVATIONS_TABLE,
        observations,
        ["request_id"],
        "fetched_at",
        derived_from=responses,
    )
    if not staged.folders:
        return
    with ScratchFolder(warehouse.spark) as scratch:
        if HISTORY_TABLE in warehouse.tables():
            all_observations = warehouse.read(OBSERVATIONS_TABLE).unionByName(
                staged.rows
            )
            history = _recompute_history(
                warehouse.read(HISTORY_TABLE), all_observations, staged.rows, scratch
            )
        else:
            history = _build_versions(
                staged.rows.withColumn("versions_kept", F.lit(0)), scratch
            )
        warehouse.commit(staged, warehouse.stage(HISTORY_TABLE, history))


def store_history(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    deliveries: int = 2,
) -> DataFrame:
    """Merge the logged crawls in ``deliveries`` batches by fetch time and return the history.

    A new version starts when the store type or headcount changes. Each store's current version has
    a null ``valid_to``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    responses = read_input(spark, data_dir, "store_responses")
    for delivery in split_into_deliveries(responses, "fetched_at", deliveries):
        apply_store_responses(warehouse, delivery)
    return warehouse.read(HISTORY_TABLE, like=_HISTORY_SCHEMA).drop("first_request_id")


def _recompute_history(
    history: DataFrame,
    all_observations: DataFrame,
    new_observations: DataFrame,
    scratch: ScratchFolder,
) -> DataFrame:
    sort_key = F.struct(*_ORDERING_COLUMNS)
    earliest_new = new_observations.groupBy("store_code").agg(
        F.min(sort_key).alias("earliest")
    )
    version_starts = history.select(
        "store_code",
        (F.col("version") - 1).alias("versions_kept"),
        F.struct(
            F.col("valid_from").alias("fetched_at"),
            F.col("first_request_id").alias("request_id"),
        ).alias("redo_from"),
    )
    prior_starts = lookup_join(version_starts, earliest_new, "store_code").where(
        F.col("redo_from") < F.col("earliest")
    )
    recompute_starts = get_latest_per_key(
        prior_starts.drop("earliest"), ["store_code"], ["versions_kept"]
    )
    affected_stores = earliest_new.join(recompute_starts, "store_code", "left").fillna(
        {"versions_kept": 0}
    )
    affected_stores = scratch.hold(affected_stores.drop("earliest"))

    unchanged_versions = lookup_join(
        history, affected_stores, "store_code", "left"
    ).where(F.isnull("versions_kept") | (F.col("version") <= F.col("versions_kept")))
    to_recompute = lookup_join(all_observations, affected_stores, "store_code").where(
        F.isnull("redo_from") | (sort_key >= F.col("redo_from"))
    )
    return unchanged_versions.select(*history.columns).unionByName(
        _build_versions(to_recompute.drop("redo_from"), scratch)
    )


def _build_versions(observations: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Group each store's observations into versions, numbered from ``versions_kept + 1``.

    The data is skewed because the web store appears in every crawl, so no step processes all of a
    store's observations in a single task.
    """
    tracked_values = F.struct(*TRACKED_COLUMNS)
    has_changed = ~tracked_values.eqNullSafe(F.col("previous"))
    numbered = (
        SortedSlices.cut(
            observations.drop(DAY_COLUMN), ["store_code"], _ORDERING_COLUMNS, scratch
        )
        .with_previous("previous", tracked_values)
        .with_running_totals({"changes": has_changed.cast("int")})
        .rows()
    )
    version = (F.col("versions_kept") + F.col("changes")).cast("int").alias("version")
    versions = scratch.hold(
        numbered.groupBy("store_code", version, *TRACKED_COLUMNS).agg(
            F.min(F.struct(*_ORDERING_COLUMNS)).alias("first"),
            F.count("*").alias("sightings"),
        )
    )
    version_ends = versions.select(
        "store_code",
        (F.col("version") - 1).alias("version"),
        F.col("first.fetched_at").alias("valid_to"),
    )
    return versions.join(version_ends, ["store_code", "version"], "left").select(
        "store_code",
        "version",
        *TRACKED_COLUMNS,
        F.col("first.fetched_at").alias("valid_from"),
        "valid_to",
        "sightings",
        F.col("first.request_id").alias("first_request_id"),
    )

"""Spark session configuration and concurrent job execution."""

import logging
import re
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Skew detection uses compressed size, which understates skew because rows with the same key compress better.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Above 2,000 partitions, Spark otherwise records only the average shuffle block size, which hides hot keys.
    "spark.shuffle.accurateBlockSkewedFactor": "2",
    # Use a shuffled hash join to skip the sort when every build-side partition is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Jobs have most stages in common, so let them reuse cached generated code instead of recompiling it.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Capturing the Python call site adds over a millisecond per column expression in a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for this library. The tuning affects performance only, never results."""
    builder = SparkSession.builder.appName("marketmart").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@lru_cache(maxsize=1)
def warn_if_blind_to_skew(spark: SparkSession) -> None:
    """Warn once if an externally created session lacks the settings needed to split skewed join partitions."""
    required_settings = [
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.skewJoin.enabled",
    ]
    missing = [
        name for name in required_settings if spark.conf.get(name).lower() != "true"
    ]
    skew_factor_key = "spark.shuffle.accurateBlockSkewedFactor"
    if (
        int(spark.conf.get("spark.sql.shuffle.partitions")) > 2000
        and float(spark.conf.get(skew_factor_key, "0")) <= 0
    ):
        missing.append(skew_factor_key)
    for name in missing:
        log.warning(
            "Hot join keys won't be split unless the session is started with %s=%s",
            name,
            SETTINGS[name],
        )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job`` concurrently for all items, so jobs on small tables can use cores left idle by larger ones.

    The threads inherit the caller's job group and scheduler pool. If a job fails, the remaining jobs
    run to completion before its exception is raised.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}

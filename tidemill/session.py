"""SparkSession setup for the CLI and tests. The jobs themselves run in any session."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming and iterative jobs reuse more plans than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every expression takes longer than planning most queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Unix sockets connect to Python workers faster. Local only: cluster container paths exceed the socket path limit.
LOCAL_DEFAULTS = {
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower()
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    local_settings = LOCAL_DEFAULTS if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("tidemill").config(
        map={**DEFAULTS, **local_settings, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()

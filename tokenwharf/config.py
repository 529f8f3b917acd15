"""Load site configuration from a TOML file. See `site.example.toml` for all settings."""

import os
import tomllib
from dataclasses import replace
from pathlib import Path

from pyspark.sql import SparkSession

from tokenwharf.plans.site import Site
from tokenwharf.sources.database import ConnectionConfig
from tokenwharf.sources.tables import ExternalTable, InputTables

PASSWORD_VARIABLE = "TOKENWHARF_JDBC_PASSWORD"


def read_site(spark: SparkSession, path: str | Path) -> Site:
    """Build a `Site` from a TOML file. Without a `[database]` section, use the session's connection settings, if any."""
    settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    external_tables = {
        name: ExternalTable(**source)
        for name, source in settings.pop("external", {}).items()
    }
    tables = InputTables(spark, settings.pop("sources", ""), external_tables)
    return Site(
        tables,
        connection=_resolve_connection(spark, settings.pop("database", None)),
        **settings
    )


def _resolve_connection(
    spark: SparkSession, db_settings: dict | None
) -> ConnectionConfig | None:
    connection = (
        ConnectionConfig(**db_settings)
        if db_settings
        else ConnectionConfig.from_session(spark)
    )
    if connection is None or PASSWORD_VARIABLE not in os.environ:
        return connection
    return replace(
        connection,
        credentials={
            **connection.credentials,
            "password": os.environ[PASSWORD_VARIABLE],
        },
    )

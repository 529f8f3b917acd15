"""Isolated sites for running a job against a directory of input tables without affecting a real target."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tokenwharf.plans.mirror import fit_for_database
from tokenwharf.plans.site import Site, set_up
from tokenwharf.sources.database import ConnectionConfig
from tokenwharf.sources.storage import ScratchSpace
from tokenwharf.sources.tables import InputTables


def create_sandbox(spark: SparkSession, data_dir: str) -> Site:
    """Create an isolated site in shared cluster storage that reads the tables in `data_dir`. Does not run setup."""
    scratch_dir = ScratchSpace(spark, "sandbox").location
    return Site(
        InputTables(spark, data_dir),
        scratch_dir.path,
        namespace=scratch_dir.name,
        retry_delay_seconds=0,
    )


def create_empty_sandbox(spark: SparkSession, data_dir: str) -> Site:
    """Create and set up a sandbox with an empty target."""
    site = create_sandbox(spark, data_dir)
    set_up(site)
    return site


def create_loaded_sandbox(spark: SparkSession, data_dir: str) -> Site:
    """Create a sandbox whose target is seeded from the `loaded_transfers` snapshot."""
    site = create_empty_sandbox(spark, data_dir)
    with site.target.change() as change:
        change.append(site.tables.loaded())
    return site


def with_database(site: Site, df: DataFrame) -> Site:
    """Return a copy of the sandbox with a database table seeded with the rows of `df` that fit its limits.

    The table is created in a new schema of the database specified in the session config. If none is configured,
    a local session uses an embedded, in-process database.
    """
    site = replace(
        site,
        connection=ConnectionConfig.from_session(site.spark)
        or ConnectionConfig.embedded(site.folder("database")),
    )
    valid_df = fit_for_database(df)
    site.database.create()
    site.database.fill(valid_df, valid_df.count())
    return site

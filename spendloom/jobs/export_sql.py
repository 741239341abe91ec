"""DuckDB SQL equivalent of the snapshot export job."""

from spendloom.jobs import load_sql

SNAPSHOT_EXPORT = load_sql.SPENDING_INCREMENTAL_LOAD

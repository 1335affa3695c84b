"""DuckDB SQL for the final tables of the queries in ``streams``, which match their batch equivalents."""

from isohyet.plans import archive_sql, ingest_sql, series_sql
from isohyet.plans.inputs_sql import READINGS

INGEST_STREAM = ingest_sql.ENRICHED_DELIVERY

STREAM_MONTHLY_SUMMARY = archive_sql.MONTHLY_ELEMENT_SUMMARY

STREAM_STATION_DAYS = series_sql.pivot_readings(READINGS)

STREAM_SPELL_ALERTS = series_sql.CONSECUTIVE_DAY_SPELLS

"""Sources and sinks: typed sheet scans, workbook ingestion and versioned table publishing."""

from plant_analytics.sources.tables import SchemaMismatch, conform, preview, scan_table, scan_tables

__all__ = ["SchemaMismatch", "conform", "preview", "scan_table", "scan_tables"]

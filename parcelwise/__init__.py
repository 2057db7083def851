"""parcelwise: reporting-warehouse jobs for a last-mile delivery business, built on Spark.

The package turns raw ERP and delivery-management (DMS) tables into denormalised
reporting tables, loads them incrementally with late-arrival handling, type cleaning
and key-based deduplication, allocates rider payouts into per-order, per-distance and
per-hour costs, and exports date-partitioned Parquet snapshots.

Layout:
    functions/  column expressions: enum decoding, money rounding, bounds, cleaning
    operators/  DataFrame operators: lookups, range joins, dedup, marks, graph walks,
                sampling, sketches
    sources/    declared-schema readers, the all-or-nothing warehouse store, snapshots
    plans/      the extracts, cost calculations, load jobs, warehouse runs and reports
    streaming/  Structured Streaming versions of the ingest and live counters
"""

__version__ = "0.1.0"

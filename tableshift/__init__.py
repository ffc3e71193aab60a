"""tableshift: move relational tables out of a legacy database with Spark.

Read tables from JDBC, Parquet extracts or the source's dump files; conform them to
the schema the source catalog declares; fill defaults and identity columns; report
NULL, key, unique and foreign-key violations as DataFrames; carry deletes and key
changes through foreign keys; and write PostgreSQL bulk-load text with a manifest,
JDBC tables or catalog tables with their comments.

Packages: ``functions`` (per-value codecs, types, defaults as column expressions),
``operators`` (conform, checks, identities, layouts, referential actions),
``sources`` (text formats, load folders, JDBC, catalog publishing), ``plans``
(catalog jobs and whole migrations), ``streaming`` (reserved).
"""

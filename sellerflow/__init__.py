"""sellerflow: Spark jobs for sellers who run many online stores.

DataFrame operators and Structured Streaming jobs for sales and product reporting, inventory
reconciliation, order intake and supplier routing, data validation, listing enrichment with pluggable
models, catalog rendering, marketplace payload export and per-store sales forecasting.

Layout:
    sources/    typed table scans, snapshot writes, webhook payload parsing, template registry
    functions/  reusable column expressions (title case, tokens, XML escaping, UTC dates)
    operators/  DataFrame -> DataFrame operators grouped by business area
    plans/      end-to-end jobs that read a folder of tables and return one result
    streaming/  Structured Streaming versions of the intake, inventory, token and queue jobs
"""

__version__ = "0.1.0"

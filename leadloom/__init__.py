"""leadloom: turn social-post reactions into sales leads with Spark.

The package is a set of DataFrame-to-DataFrame building blocks plus the jobs
that compose them:

* ``functions``  - column expressions (text clean-up, slugs, name splitting,
  e-mail domains, JSON/variant unwrapping).
* ``sources``    - declared schemas, table readers, CRM page and enrichment
  response parsing, the append-only warehouse layout and CSV export.
* ``operators``  - generic relational operators: keep-first de-duplication,
  key deltas, size-checked broadcast joins, connected components.
* ``plans``      - the jobs: ingest, CRM lead sync and delivery, enrichment,
  engagement analytics, identity resolution, data-health checks.
* ``streaming``  - incremental ingest and hourly counts over landed export files.
"""

__version__ = "0.1.0"

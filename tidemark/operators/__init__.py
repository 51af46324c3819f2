"""DataFrame operators of the load: ingest, enrich, merge, checks, runs, changes, reconcile, schema."""

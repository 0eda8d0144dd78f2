"""ETL jobs from API responses to warehouse tables: land, transform, load, merge and backfill."""

-- The popularity, or null for NaN. Parquet statistics omit NaN, so a test for equality can miss it.
CASE WHEN NOT isnan(popularity) THEN popularity END

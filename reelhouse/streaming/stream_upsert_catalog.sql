-- Streaming the records in gives the same table as merging them in batches.
${upsert_catalog}

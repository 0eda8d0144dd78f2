"""ML models: genre and trend prediction, theme clustering, topics and dense movie embeddings."""

-- Streaming the records in gives the same recommendations as scoring them at once.
${recommend_new_movies}

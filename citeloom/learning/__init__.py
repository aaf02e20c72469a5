"""Models trained on the corpus: subjects, categories, topics, forecasts and recommendations."""

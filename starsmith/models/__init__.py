"""ML models trained on warehouse data: segments, repurchase, demand, recommendations, categories."""

"""DataFrame -> DataFrame jobs: cleaning, features, spatial joins, scores and models."""

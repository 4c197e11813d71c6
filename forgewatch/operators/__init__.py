"""Domain operators: metrics, identity resolution, normalisation, dependencies and models."""

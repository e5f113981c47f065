"""Credit default models: preprocessing, training, tuning, scoring and persistence."""

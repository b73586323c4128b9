"""On-time prediction models: definition, training, persistence and scoring."""

"""The multi-stage forecaster: training, scoring, persistence and tuning with MLlib."""

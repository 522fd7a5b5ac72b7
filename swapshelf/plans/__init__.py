"""Multi-step pipelines: dataset installation, report publishing and the daily run."""

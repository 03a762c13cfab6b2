"""Rating models: fitting, tuning and persistence."""

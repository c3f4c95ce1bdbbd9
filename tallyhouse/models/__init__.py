"""Models trained on the counters. Feature engineering and training both run on Spark."""

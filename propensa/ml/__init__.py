"""Feature preparation, boosted trees, random forests, tuning and saved model bundles."""

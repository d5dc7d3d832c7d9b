"""Data splitting, feature encoding, training, scoring and evaluation for the up/down classifiers."""

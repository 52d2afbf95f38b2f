"""Fitting, tuning and applying boosted-tree classifiers."""

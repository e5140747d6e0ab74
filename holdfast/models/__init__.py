"""Classifiers, model comparison, and the registry of trained models."""

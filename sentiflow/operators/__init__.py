"""Relational operators: word statistics, ranking, labels, metrics, features and models."""

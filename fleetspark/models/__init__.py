"""Failure models: scoring, training, selection and evaluation."""

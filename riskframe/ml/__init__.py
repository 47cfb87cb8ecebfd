"""Loan default model: pipeline stages, training, evaluation and model searches."""

"""Evaluations that compare predictors and hyperparameters. Each returns a small report."""

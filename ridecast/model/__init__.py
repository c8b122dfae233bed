"""Demand regressor: training, scoring, evaluation, split counts and the run registry."""

"""Predictive models, each evaluated on a holdout period."""

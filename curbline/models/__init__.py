"""Modeling jobs on ticket data: classification, imputation, clustering and forecasting."""

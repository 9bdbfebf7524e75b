"""Isolation forest and autoencoder models. Spark samples, windows, shards and averages; numpy computes within tasks."""

"""Lightweight fleet models: job profiles and types, memory sizing, demand and anomalies."""

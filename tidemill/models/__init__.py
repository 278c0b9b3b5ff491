"""Supervised models. Training data stays on the executors; only parameter-sized aggregates are collected."""

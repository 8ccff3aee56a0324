"""Intermediate report steps, exposed as standalone queries for tracing how a metric is derived."""

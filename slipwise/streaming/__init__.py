"""Structured Streaming jobs: live client metrics, report, quarantine and inquiries."""

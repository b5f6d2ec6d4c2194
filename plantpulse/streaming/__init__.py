"""Structured Streaming jobs: cleaning, KPIs, scoring, alarms and archiving."""

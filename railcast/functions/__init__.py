"""Column expressions shared by the jobs: JSON envelopes, time parsing and feature flags."""

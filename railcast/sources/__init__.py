"""Readers and writers of the Bronze layer and of the feeds' HTTP APIs."""

"""Readers and writers: survey module tables, master CSV folders and saved models."""

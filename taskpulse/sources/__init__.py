"""Declared table schemas and readers for the raw task-tracking extract."""

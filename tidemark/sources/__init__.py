"""Declared schemas and readers for the landed topic tables (see ``logs``)."""

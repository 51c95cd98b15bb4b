"""Reusable distributed operators shared by plans, streams and jobs."""

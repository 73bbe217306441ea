"""Scoring requests in bulk: one row per request in, one row out, valid or not."""

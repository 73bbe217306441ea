"""Structured Streaming versions of the rate, preparation and scoring jobs.

Every job keeps a checkpoint, so stopping and restarting it neither loses nor repeats input.
Row-wise jobs (scoring, preparation) are stateless and append through the file sink, whose
commit log makes each batch's output appear exactly once. Running totals keep their state in
the state store or in per-batch partial results written idempotently by batch id.
"""

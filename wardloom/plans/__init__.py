"""Batch jobs that read and update workspace tables. Each job is safe to rerun."""

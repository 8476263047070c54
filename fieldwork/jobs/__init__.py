"""Batch jobs that read a directory of tables and publish to an output directory.

A run is identified by its as-of time. Rerunning with the same time and output directory is
idempotent: only unfinished steps are executed. Without an output directory, a job performs a trial
run in a new directory on shared storage.
"""

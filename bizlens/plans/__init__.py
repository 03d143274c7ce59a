"""Whole jobs that read the stored tables once and publish several
datasets: ingest, dashboard refresh, sales explorer, executive brief and
report tables."""

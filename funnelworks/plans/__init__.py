"""Batch jobs grouped by domain. Each package has transforms and a `jobs` module that runs them on a source."""

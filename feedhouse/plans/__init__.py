"""Composite jobs: loads, reports and audits built from the operators."""

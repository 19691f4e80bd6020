"""Declarative jobs: stage-list checks, reports and the job runner."""

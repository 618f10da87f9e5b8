"""Test data: sampling, synthetic trade generation and defect injection."""

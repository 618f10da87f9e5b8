"""Data-quality reports on extracts, stored trades and exports."""

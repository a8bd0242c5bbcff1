"""Data quality audits that profile all raw inputs before cleaning."""

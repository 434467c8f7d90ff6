"""Data quality audits for uploaded files, cleaning steps and stored series."""

"""Reports on the stored series, for dashboards and research."""

"""Data marts (third layer): the long-format KPI table and the star schema used by dashboards."""

"""Tideledger: a PySpark data warehouse for a marina business.

Raw bookings, work order reports and subscription events are cleaned (``staging``), resolved into
owners, boats and vendors (``entities``) and aggregated into KPIs and fact tables (``marts``), with data
quality checks between layers (``quality``). ``plans`` orchestrates the layers into end-to-end builds.
"""

__version__ = "0.1.0"
